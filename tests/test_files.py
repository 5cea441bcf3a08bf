from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from tidepool.plans import matches as P
from tidepool.sources import files


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_game_log_round_trip(spark, data_root, scale):
    tables = str(data_root / scale)
    assert_matches_sql(P.game_log_csv_roundtrip(spark, tables), P.GAME_LOG_CSV_ROUNDTRIP_SQL, tables)


def test_round_trip_keeps_awkward_strings(spark, tmp_path):
    # Made-up values: quotes, commas, line breaks, padding, empty and null.
    rows = [(1, 'say "hi", then go'), (2, "two\nlines"), (3, "  padded  "), (4, ""), (5, None), (6, "\\N text")]
    df = spark.createDataFrame(rows, "id long, s string")
    path = files.write_table(df, str(tmp_path / "t"))
    back = files.read_csv_table(spark, path, "id long, s string", key="id")
    assert sorted(back.collect()) == sorted(df.collect())


def test_key_check_rejects_repeats(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id long, s string")
    path = files.write_table(df, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        files.read_csv_table(spark, path, "id long, s string", key="id")


def test_records_by_position_lowered_and_stripped(spark, tmp_path):
    # Made-up lookup file with a header, a short row and padded fields.
    path = tmp_path / "carriers.csv"
    path.write_text("provider,sms,mms\n Acme , @SMS.acme.test,MMS.acme.test\nShort,only.sms\n")
    got = files.read_records(spark, str(path), ["provider", "sms", "mms"]).collect()
    assert [tuple(r) for r in got] == [("acme", "@sms.acme.test", "mms.acme.test"), ("short", "only.sms", None)]
