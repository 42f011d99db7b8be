"""DataFrame -> DataFrame operators shared by the warehouse builders and reports."""
