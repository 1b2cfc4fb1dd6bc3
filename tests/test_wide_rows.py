"""Tests for reading the wide cycle tables in a Spark session with default settings."""

from wellcycle.sources.tables import read_table

HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def test_wide_cycle_rows_skip_whole_stage_codegen(spark, empty_folder):
    cycles_df = read_table(spark.newSession(), empty_folder, "cycle_history").filter(
        "plunger_speed > 1"
    )
    assert "*(" not in cycles_df._jdf.queryExecution().executedPlan().toString()


def test_huge_method_limit_is_unchanged_for_narrow_tables_or_when_set_by_user(
    spark, empty_folder
):
    session = spark.newSession()
    read_table(session, empty_folder, "wells")
    assert session.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None
    session.conf.set(HUGE_METHOD_LIMIT_CONF, "12345")
    read_table(session, empty_folder, "cycle_history")
    assert session.conf.get(HUGE_METHOD_LIMIT_CONF) == "12345"
