"""Two marts fed from one bronze table, each at its own pace."""

from cinderlake.plans import attribute_mart as A
from cinderlake.plans import fire_mart as M
from cinderlake.plans.layout import MartLayout
from tests.test_fire_mart import BATCH_1, BATCH_2, table_rows, write_tsv


def test_each_mart_keeps_its_own_progress(spark, tmp_path):
    layout = MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                        bronze_db="w_bronze", silver_db="w_silver", gold_db="w_gold", attribute_db="w_attr")
    write_tsv(layout.raw_root, "2022-10-01", "a.tsv", BATCH_1)
    M.bronze_ingest(spark, layout)
    M.silver_cleanse(spark, layout)
    silver = table_rows(M.read_silver(spark, layout))

    write_tsv(layout.raw_root, "2022-10-02", "b.tsv", BATCH_2)
    M.bronze_ingest(spark, layout)
    A.attribute_mart_cleanse(spark, layout)
    # The second mart has both deliveries, rows that the first one drops, and the corrected end of fire 1.
    ends = {r.FOD_ID: r.cont_doy for r in A.read_attributes(spark, layout).collect()}
    assert ends == {"1": 36, "2": 35, "3": 61, "4": None, "5": 2, "6": None, "7": 101, "8": None, "9": 1, "10": 10}
    assert table_rows(M.read_silver(spark, layout)) == silver

    M.silver_cleanse(spark, layout)
    assert {r.FOD_ID for r in M.read_silver(spark, layout).collect()} == {"1", "3", "4", "5", "6", "9"}
