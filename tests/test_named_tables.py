import uuid
from unittest import mock

import pytest
from almoner.plans.named_tables import table_names
from almoner.sources.warehouse import Warehouse
from tests.support import collect_sorted_tuples


@pytest.fixture
def names(spark, tmp_path):
    """Create two single-row tables with a format (ORC) and a column the library does not write."""
    namespace = f"n{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{tmp_path}/a warehouse'")
    qualified_names = {name: f"{namespace}.{name}" for name in ("one", "two", "new")}
    for name in ("one", "two"):
        spark.sql(
            f"CREATE TABLE {qualified_names[name]} USING orc AS SELECT 'own' AS note, 0 AS id"
        )
    return qualified_names


def test_stage_is_visible_only_after_commit_and_preserves_schema_and_format(
    spark, names
):
    warehouse = Warehouse(spark, names)
    with warehouse.stage():
        warehouse.replace(one=spark.range(2), new=spark.range(1))
        warehouse.append_last("two", spark.range(5, 6))
        assert warehouse["one"].count() == 2 and spark.table(names["one"]).count() == 1
    assert [collect_sorted_tuples(spark.table(name)) for name in names.values()] == [
        [(None, 1), ("own", 0)],
        [(None, 5), ("own", 0)],
        [(0,)],
    ]
    replaced_df = spark.table(names["one"])
    assert ("id", "int") in replaced_df.dtypes and all(
        path.endswith(".orc") for path in replaced_df.inputFiles()
    )


def test_failed_append_rolls_back_the_stage(spark, names):
    warehouse = Warehouse(spark, names)
    with pytest.raises(Exception, match="made to fail"), warehouse.stage():
        warehouse.replace(one=spark.range(2))
        failing_expr = "IF(id < 3, id, raise_error('made to fail')) AS id"
        warehouse.append_last("two", spark.range(4).selectExpr(failing_expr))
    assert [
        collect_sorted_tuples(spark.table(names[name])) for name in ("one", "two")
    ] == [[("own", 0)]] * 2


def test_interrupted_commit_is_completed_by_the_next_run(spark, names):
    warehouse = Warehouse(spark, names)
    original_sql = spark.sql

    def crashing_sql(statement):
        if statement.startswith(f"ALTER TABLE {names['two']} SET LOCATION"):
            raise SystemExit
        return original_sql(statement)

    with mock.patch.object(spark, "sql", crashing_sql), pytest.raises(
        SystemExit
    ), warehouse.stage():
        warehouse.replace(one=spark.range(2), two=spark.range(3))
    assert [spark.table(names[name]).count() for name in ("one", "two")] == [2, 1]
    Warehouse(spark, names)
    assert [spark.table(names[name]).count() for name in ("one", "two")] == [2, 3]
