"""Builds small tables for tests, and puts results in a fixed order."""
from tessera.plans.schema import TABLE_BY_NAME


def lines_frame(spark, feed, *contents, folder="bulk-000000000001"):
    """Raw lines of one feed's export file, numbered from 1."""
    rows = [(f"{folder}/Mimic{feed}.ndjson.gz", i + 1, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, content string")


class Tables:
    """Stands in for a load: tables given as lists of rows, missing columns NULL."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def prepare_tables(self, names):
        assert set(self.rows) <= set(names)

    def prepare_all(self):
        return self

    def table(self, name):
        columns = TABLE_BY_NAME[name].column_names
        rows = [tuple(r.get(c) for c in columns) for r in self.rows.get(name, [])]
        return self.spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))

    def flat(self, feed):
        """The rows of a feed's main table as accepted lines of one file, in the order given."""
        columns = TABLE_BY_NAME[feed.table].column_names
        rows = [("f", i, None, tuple(r.get(c) for c in columns)) for i, r in enumerate(self.rows.get(feed.table, []))]
        fields = ",".join(f"{c}:string" for c in columns)
        return self.spark.createDataFrame(rows, f"source_file string, line_number bigint, error string, {feed.table} struct<{fields}>")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
