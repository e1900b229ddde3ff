"""CSV flow files: columns by each file's header, quoting, unreadable lines, and loading more than once."""

import pytest
from pyspark.sql.types import StringType

from flowguard import schema as S
from flowguard.sources.flows import ingest_flow_files, read_flow_lines, scan_flow_files

COLUMNS = [f.name for f in S.FLOW_FILE_SCHEMA.fields]


def line(columns, **values):
    return ",".join(str(values.get(c, "1")) for c in columns) + "\n"


def write(path, columns, *lines):
    path.write_text(",".join(columns) + "\n" + "".join(lines), encoding="utf-8")
    return str(path)


def test_each_file_has_its_own_columns_and_quotes(spark, tmp_path):
    folder = tmp_path / "train"
    folder.mkdir()
    write(folder / "a.csv", COLUMNS, line(COLUMNS, id=1, sbytes=5, dbytes=7, service='"say ""hi"", twice"', attack_cat='" Two\nlines "', state=""))
    other = ["extra", "Proto", *reversed(COLUMNS)]
    write(folder / "b.csv", other, line(other, id=2, sbytes=5, dbytes=7, proto="Tcp ", service='""', dur="1e-3", stcpb="9007199254740993"))
    test = write(tmp_path / "test.csv", COLUMNS, line(COLUMNS, id=1))
    rows = {(r.src, r.id): r for r in scan_flow_files(spark, {"train": str(folder), "test": test}).collect()}
    assert len(rows) == 3 and all((r.sbytes, r.dbytes) == (5, 7) for r in rows.values() if r.src == "train")
    first, second = rows["train", 1], rows["train", 2]
    assert (first.service, first.attack_cat, first.state) == ('say "hi", twice', " Two\nlines ", None)
    assert (second.proto, second.service, second.dur, second.stcpb) == ("Tcp ", None, 0.001, 9007199254740993)


@pytest.mark.parametrize("bad", [line(COLUMNS, id=2, spkts="many"), line(COLUMNS, id=2, spkts="1.5"), line(COLUMNS, id=2, rate="1.5f"), line(COLUMNS, id=2, rate="1e999"),
                                 line(COLUMNS[:10], id=2), line([*COLUMNS, "more"], id=2)])
def test_unreadable_lines_fail_a_scan_and_are_set_aside_by_a_load(spark, tmp_path, bad):
    path = write(tmp_path / "flows.csv", COLUMNS, line(COLUMNS, id=1), bad, line(COLUMNS, id=3))
    with pytest.raises(Exception, match="unreadable"):
        scan_flow_files(spark, {"train": path}).collect()
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    for _ in range(2):
        assert sorted(r.id for r in ingest_flow_files(spark, {"train": [path]}, table, aside).collect()) == [1, 3]
        (kept,) = spark.read.parquet(aside).collect()
        assert kept.file.endswith("flows.csv") and len(kept.unreadable) >= 1 and kept.src == "train"


def test_deliveries_add_what_is_new(spark, tmp_path):
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    first = write(tmp_path / "1.csv", COLUMNS, *[line(COLUMNS, id=i) for i in (1, 2, 2)])
    second = write(tmp_path / "2.csv", COLUMNS[::-1], *[line(COLUMNS[::-1], id=i) for i in (2, 3)])
    assert ingest_flow_files(spark, {"train": [first], "test": [first]}, table, aside).count() == 4
    loaded = ingest_flow_files(spark, {"train": [first, second]}, table, aside)
    assert sorted((r.src, r.id) for r in loaded.collect()) == [("test", 1), ("test", 2), ("train", 1), ("train", 2), ("train", 3)]
    with pytest.raises(ValueError, match="rate"):
        ingest_flow_files(spark, {"train": [write(tmp_path / "3.csv", [c for c in COLUMNS if c != "rate"], "")]}, table, aside)


def test_each_number_is_matched_once(spark, tmp_path):
    path = write(tmp_path / "flows.csv", COLUMNS, line(COLUMNS))
    key = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = read_flow_lines(spark, [path])._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("RLIKE") == sum(not isinstance(f.dataType, StringType) for f in S.FLOW_FILE_SCHEMA.fields)
