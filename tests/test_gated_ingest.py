"""Files held back until they agree with the delivery manifest."""

import os

import pytest

from cinderlake.plans import fire_mart as M
from cinderlake.plans.gated_ingest import gated_refresh
from cinderlake.plans.layout import MartLayout
from tests.test_fire_mart import BATCH_1, BATCH_2, write_tsv


@pytest.fixture()
def layout(tmp_path):
    return MartLayout(raw_root=str(tmp_path / "raw"), curated_root=str(tmp_path / "curated"),
                      bronze_db="h_bronze", silver_db="h_silver", gold_db="h_gold", attribute_db="h_attr")


def test_a_held_file_is_loaded_once_it_agrees(spark, layout):
    def manifest(**declared):
        rows = [(f"file:/lake/raw/wildfire/fires/2022-10-0{name[0]}/in/{name[1:]}.tsv", n) for name, n in declared.items()]
        return spark.createDataFrame(rows, "source_file string, declared_rows long")

    def names(day, name):
        return f"{day}{name}"

    write_tsv(layout.raw_root, "2022-10-01", "good.tsv", BATCH_1)
    write_tsv(layout.raw_root, "2022-10-02", "late {1}, +x.tsv", BATCH_2[:2])
    write_tsv(layout.raw_root, "2022-10-02", "extra.tsv", BATCH_2[3:])
    write_tsv(layout.raw_root, "2022-10-03", "unknown.tsv", [("50", "2001", "1", "1", "9.0", "9.0")])
    announced = manifest(**{names(1, "good"): len(BATCH_1), names(2, "late {1}, +x"): len(BATCH_2), names(2, "extra"): 0, names(3, "never"): 5})

    for _ in range(2):
        held = gated_refresh(spark, layout, announced)
        assert {(os.path.basename(r.file), r.declared_rows, r.delivered_rows, r.status) for r in held.collect()} == {
            ("late {1}, +x.tsv", 4, 2, "short"), ("extra.tsv", 0, 1, "excess"), ("unknown.tsv", None, 1, "unannounced")}
        assert M.read_bronze(spark, layout).count() == len(BATCH_1)
    before = {tuple(r) for r in M.read_silver(spark, layout).collect()}

    write_tsv(layout.raw_root, "2022-10-02", "late {1}, +x.tsv", BATCH_2)
    for _ in range(2):
        assert gated_refresh(spark, layout, announced).count() == 2
        assert M.read_bronze(spark, layout).count() == len(BATCH_1) + len(BATCH_2)
    after = {tuple(r) for r in M.read_silver(spark, layout).collect()}
    assert before < after and {r[4] for r in after - before} == {"1", "9"}
    assert not M.read_gold(spark, layout).where("FireID = '9'").isEmpty()
