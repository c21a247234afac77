from rawdata import small_exports, write_exports

from tillstar.__main__ import main


def test_cli_refresh_prints_rows_and_fails_on_a_broken_layer(spark, tmp_path, capsys):
    raw = write_exports(spark, str(tmp_path / "raw"), small_exports())
    assert main([raw, "--warehouse", str(tmp_path / "wh"), "--catalog-prefix", "cli_"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert "silver\torders\t6" in lines and "gold\tfact_sales\t9" in lines
    assert spark.table("cli_gold.fact_sales").count() == 9
    rows = small_exports()
    rows["raw_products"].append(("105", None, "Paper", "1", 9))
    bad = write_exports(spark, str(tmp_path / "bad"), rows)
    assert main([bad, "--warehouse", str(tmp_path / "wh")]) == 1
