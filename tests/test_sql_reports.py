"""Files of SQL statements over stored tables."""

from martforge.plans import sql_reports
from martforge.plans.star import build_star
from martforge.session import run_folder
from martforge.sources.store import TableStore


def test_statements_end_outside_quotes_and_comments():
    text = """
    -- first; not a statement
    SELECT ';' AS a, "--" AS b, 'it\\'s; fine' AS c -- rest; of line
    ;; -- nothing here
    ;
    SELECT `x;y`,
      1 - -1 /* kept; whole */ ; /* only a remark */ ;
    SELECT r'\\' ; SELECT 'a''b;'
    """
    got = [" ".join(s.split()) for s in sql_reports.split_statements(text)]
    assert got == [
        """SELECT ';' AS a, "--" AS b, 'it\\'s; fine' AS c""",
        "SELECT `x;y`, 1 - -1 /* kept; whole */",
        "SELECT r'\\'",
        "SELECT 'a''b;'",
    ]
    assert sql_reports.split_statements(" -- nothing\n ; \n") == []


def test_results_keep_their_order_and_names(spark):
    store = TableStore(spark, run_folder(spark, "t-sql-order"))
    store.replace({"numbers": spark.range(0, 5000, numPartitions=7)})
    names = sql_reports.run_reports(store, "SELECT id, id % 7 AS id, 1 AS position FROM numbers ORDER BY 2, 1 DESC; SELECT id FROM numbers WHERE id < 0")
    assert names == ["report_1", "report_2"]
    report = store.read("report_1")
    assert report.columns == ["position", "id", "id_2", "position_3"]
    rows = [(r.position, r.id) for r in report.orderBy("position").collect()]
    assert rows == list(enumerate(sorted(range(5000), key=lambda i: (i % 7, -i)), 1))
    assert store.read("report_2").count() == 0
