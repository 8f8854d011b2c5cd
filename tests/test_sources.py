import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from matflow import PlantTables, schemas, session
from matflow.errors import MissingTableError, SchemaError, SettingsError
from matflow.plans import extract, preparation, reports
from matflow.sources import plant, readers
from matflow.sources.readers import FileSource, JdbcSource, TableFolderSource
from tests import example_plant
from tests.builders import movement, order_id, raw_movements_df, values, write_file

# Dummy credentials for the tests.
USER, PASSWORD = "APP", "not-a-real-password"

_SQL_TYPES = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
_DATABASE_MOVEMENTS = [*example_plant.MOVEMENTS, movement(id=None), movement(id=3)]


@pytest.fixture(scope="module")
def database(spark) -> str:
    """Load the example plant into Derby and return its JDBC URL. Derby ships with Spark, runs in memory and opens no port."""
    url = "jdbc:derby:memory:plant;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()

    def to_sql_literal(value: object) -> str:
        return (
            "NULL"
            if value is None
            else str(value) if isinstance(value, (int, float)) else f"'{value}'"
        )

    def create_table(name: str, schema: StructType, rows: list) -> None:
        spark_types = [field.dataType.simpleString() for field in schema]
        columns_ddl = ", ".join(
            f"{column} {_SQL_TYPES.get(dtype, dtype)}"
            for column, dtype in zip(schema.names, spark_types)
        )
        statement.execute(f"CREATE TABLE {name} ({columns_ddl})")
        for row in rows:
            row_values = (
                [row.get(column) for column in schema.names]
                if isinstance(row, dict)
                else row
            )
            statement.execute(
                f"INSERT INTO {name} VALUES ({', '.join(map(to_sql_literal, row_values))})"
            )

    create_table("movements", schemas.MOVEMENTS, _DATABASE_MOVEMENTS)
    create_table("nothing", schemas.MOVEMENTS, [])
    create_table("notifications", schemas.NOTIFICATIONS, example_plant.NOTIFICATIONS)
    create_table("headers", schemas.PRODUCT_HEADERS, example_plant.HEADERS)
    create_table("layers", schemas.BOM_ITEMS, example_plant.LAYERS)
    connection.close()
    return url


def test_extracts_movements_over_jdbc_in_parallel(spark, database, folder):
    source = JdbcSource(
        database, "movements", USER, PASSWORD, split_by="id", connections=3
    )
    assert source.read(spark, schemas.MOVEMENTS).rdd.getNumPartitions() == 3
    manifest = extract.extract_movements(source, folder)
    assert values(folder.read(plant.MOVEMENTS)) == values(
        raw_movements_df(spark, _DATABASE_MOVEMENTS)
    )
    assert manifest["rows"] == manifest["source_rows"] == 14
    manifest_json = Path(manifest["manifest"]).read_text()
    assert json.loads(manifest_json) == manifest
    assert PASSWORD not in manifest_json + repr(source)


@pytest.mark.parametrize(
    ("name", "rows"), [("movements", _DATABASE_MOVEMENTS), ("nothing", [])]
)
def test_extracts_movements_over_jdbc_in_chunks(spark, database, folder, name, rows):
    source = JdbcSource(database, name, split_by="id", connections=2)
    assert extract.extract_movements_in_chunks(source, folder, "run", portions=3)[
        "rows"
    ] == len(rows)
    assert values(folder.read(plant.MOVEMENTS)) == values(raw_movements_df(spark, rows))
    assert folder.read(plant.MOVEMENTS).schema == schemas.MOVEMENTS


def test_extracts_notifications_over_jdbc_partitioned_by_timestamp(
    spark, database, folder
):
    source = JdbcSource(database, "notifications", split_by="date_notif", connections=4)
    assert source.read(spark, schemas.NOTIFICATIONS).rdd.getNumPartitions() == 4
    extract.extract_notifications(source, folder)
    expected = [
        (order_id(int(row["orden"])), row["date_notif"])
        for row in example_plant.NOTIFICATIONS[:4]
    ]
    assert values(folder.read(plant.NOTIFICATIONS), "orden", "date_notif") == expected


def test_product_report_reads_product_tables_over_jdbc(
    spark, database, example_dir, folder
):
    sources = {
        plant.PRODUCT_HEADERS: JdbcSource(database, "headers"),
        plant.BOM_LAYERS: JdbcSource(database, "layers", split_by="material"),
    }
    reports.product_report(PlantTables(spark, example_dir, sources), folder)
    compositions_df = folder.read(reports.PRODUCT_COMPOSITIONS)
    assert values(compositions_df, "product", "product_text") == [
        ("701", "front"),
        ("703", None),
    ]


def test_family_product_filter_is_pushed_down_to_database(
    spark, database, example_dir, folder, monkeypatch
):
    def load_spy(source, session, predicates):
        recorded_queries.extend((source.table, predicate) for predicate in predicates)
        return original_load(source, session, predicates)

    original_load = JdbcSource._load_shares
    recorded_queries = []
    monkeypatch.setattr(JdbcSource, "_load_shares", load_spy)
    monkeypatch.setattr(readers, "_KEYS_PER_STATEMENT", 2)
    tables = {plant.PRODUCT_HEADERS: "headers", plant.BOM_LAYERS: "layers"}
    sources = {
        name: JdbcSource(database, table, connections=1)
        for name, table in tables.items()
    }
    extract.extract_family_catalogue(PlantTables(spark, example_dir, sources), folder)
    expected_predicates = ["material IN (701, 702)", "material IN (703)"]
    assert sorted(recorded_queries) == [
        (table, predicate)
        for table in tables.values()
        for predicate in expected_predicates
    ]
    assert values(folder.read(plant.PRODUCT_HEADERS)) == example_plant.HEADERS
    assert (
        values(folder.read(plant.BOM_LAYERS), "material")
        == [701] * 8 + [702] * 2 + [703] * 4
    )


# All hosts and credentials below are dummy values.
@pytest.mark.parametrize(
    ("url", "shown"),
    [
        (
            "jdbc:sqlserver://db.example;user=u;password=p@ss;databaseName=erp",
            "//db.example;databaseName=erp",
        ),
        ("jdbc:postgresql://db.example/erp?user=u&password=p@ss", "//db.example/erp"),
        ("jdbc:mysql://u:p@ss@db.example/erp", "db.example/erp"),
        ("jdbc:oracle:thin:u/p@ss@db.example:1521/erp", "db.example:1521/erp"),
        (
            "jdbc:db2://db.example:50000/erp:user=u;password=p@ss;",
            "//db.example:50000/erp",
        ),
        ("jdbc:db2://db.example:50000/erp:password=p@ss;", "//db.example:50000/erp"),
    ],
)
def test_jdbc_source_description_redacts_credentials(url, shown):
    description = JdbcSource(url, "t").describe()
    assert description.endswith(f"{shown} t")
    assert "ss" not in description and "p@" not in description


def test_missing_jdbc_settings_are_reported_by_name(monkeypatch):
    monkeypatch.setenv("ERP_URL", "jdbc:derby:memory:none")
    with pytest.raises(SettingsError, match="ERP_USER, ERP_PASSWORD"):
        JdbcSource.from_environment("ERP", "movements")
    with pytest.raises(SettingsError):
        JdbcSource("", "movements")


def test_missing_snapshot_or_column_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="material_movements"):
        PlantTables(spark, tmp_path).movements
    schema_without_lot = StructType(
        [field for field in schemas.MOVEMENTS if field.name != "lote"]
    )
    write_file(
        tmp_path / "material_movements.parquet", [movement()], schema_without_lot
    )
    with pytest.raises(SchemaError, match="lote"):
        PlantTables(spark, tmp_path).movements


def test_columns_are_matched_case_insensitively_and_cast_to_schema(spark, tmp_path):
    file_schema = StructType.fromDDL(
        "EXTRA int, TEXTO_BREVE_MATERIAL string, ZFOR int, Material int"
    )
    source = FileSource(
        write_file(tmp_path / "headers.parquet", [(0, "front", 801, 701)], file_schema)
    )
    assert values(source.read(spark, schemas.PRODUCT_HEADERS)) == [
        (701, "801", "front")
    ]


def test_missing_notifications_only_warn(spark, tmp_path, caplog):
    assert PlantTables(spark, tmp_path).notifications.isEmpty()
    assert "every order counts as pending" in caplog.text


def test_stored_clean_movements_keep_raw_columns_and_are_usable_as_source(
    spark, example, folder
):
    preparation.store_clean_movements(example.raw_movements, folder)
    stored_tables = PlantTables(
        spark,
        None,
        {plant.CLEAN_MOVEMENTS: TableFolderSource(folder.path, plant.CLEAN_MOVEMENTS)},
    )
    assert values(stored_tables.movements) == values(example.movements)
    assert values(stored_tables.movements, "orden", "cantidad") == values(
        example.raw_movements, "orden", "cantidad"
    )


def test_large_file_is_cleaned_into_sorted_files_of_bounded_size(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    rows = [
        movement(id=n, orden=str(n % 7), registrado_el="20240101" if n % 5 else None)
        for n in range(3_000)
    ]
    source_df = spark.read.parquet(write_file(tmp_path / "movements.parquet", rows))
    assert values(
        preparation.store_clean_movements(source_df, folder), "movement_id"
    ) == list(range(3_000))
    for file in Path(folder.locations(plant.CLEAN_MOVEMENTS)[0]).glob("*.parquet"):
        sort_keys = [
            (row["year"] or 0, row["order_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert len(sort_keys) <= 200 and sort_keys == sorted(sort_keys)
