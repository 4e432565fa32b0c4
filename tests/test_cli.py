"""The command line writes reports and checks as Parquet tables."""

from wayfare.__main__ import CHECKS, main
from wayfare.sources.tables import table_path


def test_report_and_check_write_tables(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    assert main(["report", "loyalty_group_revenue", "--input", folder, "--output", scratch_dir]) == 0
    written = spark.read.parquet(table_path(scratch_dir, "loyalty_group_revenue"))
    assert written.columns == ["loyalty_group", "total_revenue"] and written.count() > 0
    assert main(["check", "--input", folder, "--output", f"{scratch_dir}/checks"]) == 0
    for name in CHECKS:
        spark.read.parquet(table_path(f"{scratch_dir}/checks", name)).collect()


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hotel_rating_revenue" in names and "check_foreign_keys" in names
