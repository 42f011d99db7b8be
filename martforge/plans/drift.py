"""Loading documents whose shape may have drifted away from their declared schema.

Each JSON document is parsed without a schema and compared with the declared one, object by
object. What still fits is loaded; what does not is reported and never fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.plans.star import star_dim_users
from martforge.schemas import STAR_SPECS, raw_schema
from martforge.sources.store import TableStore


def _objects(schema: T.StructType, path: tuple[str, ...] = ()) -> dict[tuple[str, ...], T.StructType]:
    """The declared objects of a document by their paths, outer ones first."""
    found = {path: schema}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found |= _objects(f.dataType, (*path, f.name))
    return found


def _parsed(documents: DataFrame, schema: T.StructType) -> tuple[DataFrame, dict[tuple[str, ...], Column]]:
    """Documents with one map of fields for each declared object; null where it is absent or no object."""
    parsed = documents.where("document is not null").select(F.try_parse_json("document").alias("whole"))
    columns = {}
    for i, path in enumerate(_objects(schema)):
        value = F.try_element_at(columns[path[:-1]], F.lit(path[-1])) if path else F.col("whole")
        parsed = parsed.withColumn(f"object{i}", F.try_variant_get(value, "$", "map<string,variant>"))
        columns[path] = F.col(f"object{i}")
    return parsed, columns


def _json_type(value: Column) -> Column:
    """STRING, NUMBER, BOOLEAN, OBJECT or ARRAY; VOID for a JSON null, null for an absent value."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "NUMBER").otherwise(name)


def _declared_type(kind: T.DataType) -> str:
    names = {T.StructType: "OBJECT", T.ArrayType: "ARRAY", T.BooleanType: "BOOLEAN"}
    return "NUMBER" if isinstance(kind, T.NumericType) else names.get(type(kind), "STRING")


def _located(names: Column, prefix: str, problem: str) -> Column:
    return F.transform(names, lambda n: F.struct(F.concat(F.lit(prefix), n).alias("field"), F.lit(problem).alias("problem")))


def drift_report(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """How many documents (JSON text in ``document``) depart from ``schema``, per field and problem.

    ``missing``: declared, but not in an object that is there. ``unexpected``: there, even as
    null, but not declared. ``type``: a value of another JSON type than declared; null fits all.
    Fields go by their path, joined with dots; names are compared exactly. Elements of arrays
    are not looked into. Text that is no JSON object counts as ``type`` with an empty path.
    """
    parsed, objects = _parsed(documents, schema)
    found = [F.when(objects[()].isNull(), F.array(F.struct(F.lit("").alias("field"), F.lit("type").alias("problem"))))]
    for path, declared in _objects(schema).items():
        fields, prefix = objects[path], "".join(f"{p}." for p in path)
        names, there = F.array(*[F.lit(f.name) for f in declared.fields]), F.map_keys(fields)
        differs = [
            F.when(~_json_type(value).isin("VOID", _declared_type(f.dataType)), F.lit(f.name))
            for f in declared.fields for value in [F.try_element_at(fields, F.lit(f.name))]
        ]
        listed = {"missing": F.array_except(names, there), "unexpected": F.array_except(there, names), "type": F.array_compact(F.array(*differs))}
        found += [_located(names, prefix, problem) for problem, names in listed.items()]
    none = F.array().cast("array<struct<field:string,problem:string>>")
    problems = parsed.select(F.inline(F.concat(*[F.coalesce(f, none) for f in found])))
    return problems.groupBy("field", "problem").agg(F.count("*").alias("documents"))


def read_drifted(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """The documents as rows of ``schema``.

    Missing fields are null and unexpected ones are dropped. Text that is a plain whole number
    counts as that number where one is declared; other values of a wrong type are null, except
    that a declared text takes any value as text.
    """
    parsed, objects = _parsed(documents, schema)

    def converted(value: Column, kind: T.DataType, path: tuple[str, ...]) -> Column:
        if isinstance(kind, T.StructType):
            return F.when(objects[path].isNotNull(), row(kind, path))
        if isinstance(kind, T.NumericType):
            text = F.try_variant_get(value, "$", "string")
            return F.when((_json_type(value) == "NUMBER") | text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))
        plain = F.try_variant_get(value, "$", kind.simpleString())
        return plain if isinstance(kind, T.StringType) else F.when(_json_type(value) == _declared_type(kind), plain)

    def row(declared: T.StructType, path: tuple[str, ...]) -> Column:
        value = {f.name: F.try_element_at(objects[path], F.lit(f.name)) for f in declared.fields}
        return F.struct(*[converted(value[f.name], f.dataType, (*path, f.name)).alias(f.name) for f in declared.fields])

    return parsed.select(row(schema, ()).alias("row")).select("row.*")


def load_drifted_users(store: TableStore, documents: DataFrame) -> DataFrame:
    """Store the user dimension of a delivery of JSON documents, and report how their shape has drifted."""
    schema = raw_schema("raw_users")
    store.replace({"dim_users": star_dim_users(read_drifted(documents, schema))}, STAR_SPECS)
    store.replace({"user_drift": drift_report(documents, schema)})
    return store.read("user_drift")
