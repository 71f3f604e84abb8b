"""CSV feeds and JSON requests as they arrive, with made-up odd and broken lines."""

import datetime as dt
import gzip

from tidecast.sources.quotes import load_csv_quotes
from tidecast.sources.requests import load_json_requests


def test_csv_feeds(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    # Columns in an order of their own; names with commas, quotes, line breaks and blanks.
    (tmp_path / "a" / "1.csv").write_bytes((
        'ticker,seq,date,close,brand_name,industry_tag,source,fetched_at,volume\n'
        'AA,1,2024-01-02 00:00:00-05:00,10.1,"Ä ""B"", \\C\r\nD ",N/A,kaggle,2024-01-03T04:05:06.123456Z,7\n'
        'AA,1,2024-01-02 00:00:00-05:00,10.1,"Ä ""B"", \\C\r\nD ",N/A,kaggle,2024-01-03T04:05:06.123456Z,7\n'
        'BB,2,N/A,10,,null,kaggle,2024-01-03T04:05:06.123456Z,\n'
        'CC,3,2024-01-02,cheap,x,,kaggle,2024-01-03T04:05:06.123456Z,1\n'
        'DD,4,2024-01-04,,,null,kaggle,2024-01-03T04:05:06.123456+00:00,\n').encode())
    (tmp_path / "b" / "1.csv").write_text("seq,date,ticker,open\n5,2024-02-29,null,0.1\n")
    out = {r.seq: r for r in load_csv_quotes(spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "bad")).collect()}
    assert sorted(out) == [1, 4, 5]
    assert (out[1].trade_date, out[1].close, out[1].volume, out[1].brand_name, out[1].industry_tag) == (
        dt.date(2024, 1, 2), 10.1, 7, 'Ä "B", \\C\r\nD ', "N/A")
    assert out[1].fetched_at == dt.datetime(2024, 1, 3, 4, 5, 6, 123456)
    assert (out[4].close, out[4].brand_name, out[4].industry_tag, out[5].ticker, out[5].open, out[5].source) == (None, None, "null", "null", 0.1, None)
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "bad" / "bad_dates")).collect()] == [2]
    assert ["cheap" in r.line for r in spark.read.parquet(str(tmp_path / "bad" / "misfits")).collect()] == [True]


def test_json_requests(spark, tmp_path):
    plain = ('{"ticker": " aa ", "request_id": "r1", "past_horizon": 0, "received_at": "2024-01-02T03:04:05.000006Z", '
             '"series": {"close": [1.5, null], "date": ["x", "x"]}}\n{"request_id": "r2", "series": {}}\nnot json\n[1]\n')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(plain)
    (tmp_path / "in" / "b.json.gz").write_bytes(gzip.compress(
        b'{"request_id": "r2", "series": {}}\n{"series": {"close": []}, "request_id": "r3"}\n{"request_id": "r4", "past_horizon": "many"}\n'))
    out = {r.request_id: tuple(r)[1:] for r in load_json_requests(spark, str(tmp_path / "in"), str(tmp_path / "bad")).collect()}
    assert out == {
        "r1": (dt.datetime(2024, 1, 2, 3, 4, 5, 6), "NA", " aa ", 0, "default", (["x", "x"], [1.5, None])),
        "r2": (None, "NA", "NA", 1, "default", None),
        "r3": (None, "NA", "NA", 1, "default", (None, [])),
    }
    aside = {r.document for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert {"not json", "[1]", '{"request_id": "r4", "past_horizon": "many"}'} == aside
