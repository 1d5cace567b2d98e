"""Consistency, freshness and pruning tests for table layouts, models and exports."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    connect,
    get_physical_plan,
    collect_rows,
    sample_dir,
)
from tests.records import trip_table, trips, write_parquet
from tripmill import GREEN, YELLOW, Month
from tripmill.plans import models, queries
from tripmill.plans.export import export_month
from tripmill.plans.models import Model
from tripmill.plans.warehouse import (
    EXTERNAL,
    PARTITIONED,
    PLAIN,
    VIEW,
    Warehouse,
    land_then_query,
)
from tripmill.schema import DROPOFF, PICKUP

DROPOFFS = [
    None,
    "2024-03-01 00:00",
    "2024-03-15 23:59:59.999999",
    "2024-03-16 00:00",
    *["2024-03-05 09:00"] * 4,
]
MARCH = [
    {PICKUP: f"2024-02-29 23:0{minute}", DROPOFF: dropoff, "vendorid": vendor}
    for minute in range(10)
    for vendor in (2, 1, 7)
    for dropoff in DROPOFFS
]


@pytest.fixture
def warehouse(catalog, tmp_path):
    write_parquet(
        tmp_path / YELLOW.file_name(Month(2024, 3)), trip_table(MARCH, YELLOW)
    )
    (tmp_path / YELLOW.file_name(Month(2023, 12))).write_text(
        "made-up damage: reading this file would fail"
    )
    yellow_warehouse = Warehouse(catalog, YELLOW, 2024)
    yellow_warehouse.build(str(tmp_path))
    return yellow_warehouse


def test_all_layouts_have_same_rows_after_rebuild(spark, warehouse, tmp_path):
    warehouse.build(str(tmp_path))
    for layout in (EXTERNAL, VIEW, PLAIN, PARTITIONED):
        assert_same_rows(
            collect_rows(warehouse.read(layout)),
            collect_rows(trips(spark, MARCH, YELLOW)),
        )


def test_large_partition_is_split_into_files_sorted_by_vendor(warehouse):
    partition_df = warehouse.catalog.read(warehouse.table(PARTITIONED)).filter(
        "dropoff_date = '2024-03-05'"
    )
    rows_in_file_order = sorted(
        collect_rows(
            partition_df.select(
                "_metadata.file_path", "_metadata.row_index", "vendorid"
            )
        )
    )
    assert len({path for path, _, _ in rows_in_file_order}) > 1
    assert [vendor for _, _, vendor in rows_in_file_order] == [1] * 40 + [2] * 40 + [
        7
    ] * 40


def test_queries_prune_partitions_and_columns(warehouse):
    plan = get_physical_plan(
        warehouse.active_vendors([PARTITIONED], "2024-03-01", "2024-03-15")
    )
    assert (
        "PartitionFilters: [isnotnull(dropoff_date" in plan
        and "ReadSchema: struct<vendorid:bigint>" in plan
    )
    assert "ReadSchema: struct<>" in get_physical_plan(
        warehouse.row_counts([PARTITIONED])
    )
    assert "ReadSchema: struct<pulocationid:bigint>" in get_physical_plan(
        warehouse.read(PLAIN, ["pulocationid"])
    )


def test_only_unpartitioned_table_scans_rows_outside_date_range(spark):
    ((total_count, matching_count),) = connect(sample_dir("sf0.001")).sql("""
        SELECT count(*), count(*) FILTER (tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15')
        FROM yellow_trips WHERE source_file GLOB '*_2024-*'""").fetchall()
    costs_df = queries.layout_scan_costs(spark, sample_dir("sf0.001"))
    expected = [
        (PARTITIONED, matching_count, matching_count),
        (PLAIN, total_count, matching_count),
    ]
    assert_same_rows(
        collect_rows(costs_df.select("layout", "rows_at_most", "matching_rows")),
        expected,
    )


def test_new_files_appear_only_in_external_table_and_view(warehouse, tmp_path):
    layouts = [EXTERNAL, VIEW, PLAIN]
    assert collect_rows(warehouse.row_counts(layouts)) == [
        (layout, 240) for layout in layouts
    ]
    write_parquet(tmp_path / YELLOW.file_name(Month(2024, 4)), trip_table([{}], YELLOW))
    warehouse.notice_new_files()
    assert collect_rows(warehouse.row_counts(layouts)) == [
        (EXTERNAL, 241),
        (VIEW, 241),
        (PLAIN, 240),
    ]


def test_months_with_schema_drift_are_queryable_in_every_layout_after_landing(
    warehouse, catalog, tmp_path
):
    overrides = [
        {"fare_amount": 0, "vendorid": 4, "note": "x"},
        {"passenger_count": 0.5},
    ]
    drifted_table = trip_table(
        overrides, YELLOW, passenger_count="double", note="string"
    )
    write_parquet(tmp_path / YELLOW.file_name(Month(2024, 6)), drifted_table)
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        warehouse.build(str(tmp_path))
    assert collect_rows(warehouse.row_counts([EXTERNAL, PLAIN])) == [
        (EXTERNAL, 240),
        (PLAIN, 240),
    ]

    landing_dir = str(tmp_path / "landed")
    outcomes, result_df = land_then_query(
        catalog, str(tmp_path), landing_dir, 2024, [3, 5, 6], "2024-03-01", "2024-03-15"
    )
    assert [outcome.status for outcome in outcomes.values()] == [
        "landed",
        "missing",
        "landed",
    ]
    expected = [
        ("all_trips", None, 241),
        ("zero_fares", None, 1),
        ("pickup_locations", 74, 241),
        ("vendors", 4, 1),
    ]
    expected += [("vendors", vendor, 60) for vendor in (1, 2, 7)]
    assert_same_rows(
        collect_rows(result_df),
        [
            (layout, *row)
            for layout in (EXTERNAL, PLAIN, PARTITIONED)
            for row in expected
        ],
    )
    assert "PartitionFilters: [isnotnull(dropoff_date" in get_physical_plan(result_df)
    assert all(landing_dir in file for file in warehouse.read(EXTERNAL).inputFiles())
    assert warehouse.read(PARTITIONED).filter("note = 'x'").count() == 1


def test_null_id_fails_only_not_null_check_for_any_materialization(catalog):
    checks = {"id": ["unique", "not_null"]}
    for kinds in (("table", "view"), ("view", "table"), ("table", "view")):
        model_defs = [
            Model("first", "SELECT 1 AS id UNION ALL SELECT NULL", kinds[0], checks),
            Model("second", "SELECT * FROM {first} WHERE id = 1", kinds[1], checks),
        ]
        models.build_models(catalog, model_defs)
        expected = [
            ("first", "id", "unique", kinds[0], 2, 0, True),
            ("first", "id", "not_null", kinds[0], 2, 1, False),
        ]
        expected += [
            ("second", "id", check, kinds[1], 1, 0, True) for check in checks["id"]
        ]
        assert_same_rows(
            collect_rows(models.check_models(catalog, model_defs)), expected
        )


@pytest.mark.parametrize(
    "wrong",
    [{"kind": "index"}, {"checks": {"id": ["positive"]}}, {"definition": print}],
)
def test_invalid_model_raises_on_construction(wrong):
    with pytest.raises(ValueError, match="mine"):
        Model(**{"name": "mine", "definition": "SELECT 1", **wrong})


def test_check_failures_are_counted_without_dropping_rows(spark, catalog):
    trips_df = trips(
        spark, [{"vendorid": 2}] * 3 + [{"vendorid": None}] * 2 + [{"vendorid": 1}]
    )
    model_defs = models.trip_models(
        trips_df.withColumn("service", F.lit("green")), vendor_id=1
    )
    models.build_models(catalog, model_defs)
    checks_df = models.check_models(catalog, model_defs).select(
        "model", "check_name", "failures", "passed"
    )
    expected = [
        ("all_trips", "unique", 1, False),
        ("all_trips", "not_null", 2, False),
        ("vendor_trips", "unique", 0, True),
        ("vendor_trips", "not_null", 0, True),
    ]
    assert_same_rows(collect_rows(checks_df), expected)
    assert catalog.read(models.ALL_TRIPS).count() == 6


def test_view_model_reflects_base_table_changes(spark, catalog):
    models.build_models(
        catalog,
        models.trip_models(trips(spark, [{}]).withColumn("service", F.lit("green")), 1),
    )
    catalog.append(models.ALL_TRIPS, catalog.read(models.ALL_TRIPS))
    assert catalog.read(models.VENDOR_TRIPS).count() == 2


def test_export_overwrites_only_target_month(spark, tmp_path):
    trips_df = trips(
        spark,
        [
            {PICKUP: "2024-03-31 23:59:59.999999"},
            {PICKUP: "2024-04-01"},
            {PICKUP: None},
        ],
        GREEN,
    )
    march_path, april_path, _ = (
        export_month(trips_df, GREEN, Month(2024, month), str(tmp_path))
        for month in (3, 4, 4)
    )
    assert "2024-03" in march_path
    assert [
        collect_rows(spark.read.parquet(path).select("row_id"))
        for path in (march_path, april_path)
    ] == [[(1,)], [(2,)]]
