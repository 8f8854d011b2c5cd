"""Export CSV files that open in spreadsheets and round-trip losslessly through Spark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from matflow.errors import MissingTableError
from matflow.sources.table_folder import Transaction, TableFolder

# RFC 4180 with a header row: quotes are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stay below the worksheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000


def overwrite_with_csv(txn: Transaction, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the table with `df` in CSV format, and return it read back with the schema of `df`.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    subfolder = txn.new_subfolder(name)
    writer = df.write.options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(f"{txn.path}/{subfolder}")
    # Spark reads an empty field as `nullValue`, then converts every string equal to it to null. The default
    # would also turn empty strings into nulls, so use a random sentinel that matches no real value.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return txn.adopt(
        name, [subfolder], df.schema, file_format="csv", read_options=options
    )


def export_tables(
    source: TableFolder, target: TableFolder, names: Sequence[str] | None = None
) -> dict[str, str]:
    """Overwrite the CSV export of the named tables (all by default) and return each table's output folder."""
    snapshot = source.pinned()
    names = names or snapshot.names()
    if not names:
        raise MissingTableError(f"{source.path} has no tables to export.")
    with target.update() as txn:
        for name in names:
            overwrite_with_csv(txn, name, snapshot.read(name))
    return {name: target.locations(name)[0] for name in names}
