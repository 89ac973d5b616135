"""Raw report responses: made-up texts, whole and broken, become landed rows and a quarantine."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows_of

from topicpulse.plans import sync
from topicpulse.sources import responses

LANDED, DAY = dt.datetime(2023, 11, 2, 19, 52, 21), dt.date(2023, 11, 1)


def analytics(*rows, names=("ga:sessions", "ga:pageviews"), header=("ga:pagePathLevel2",)):
    return {"columnHeader": {"dimensions": list(header), "metricHeader": {"metricHeaderEntries": [{"name": n, "type": "INTEGER"} for n in names]}},
            "data": {"rows": [{"dimensions": [path], "metrics": [{"values": v} for v in ranges]} for path, *ranges in rows], "totals": [{"values": ["9"]}]}}


TEXTS = [
    # A pretty-printed text with two reports and two date ranges.
    (1, "pv", json.dumps({"reports": [analytics(("/Bread/", ["1", "2"]), ("/Tea?x=1", ["3", "4"], ["5", "1,000"])), analytics(("/Bread", ["7", "8"]))]}, indent=2)),
    (2, "pv", json.dumps({"reports": [analytics(("/Bread/", ["100", "200"]))]})[:-20]),
    (3, "pv", json.dumps({"reports": [{"columnHeader": {}, "data": {"rowCount": 0}}]})),
    (4, "st", json.dumps({"rows": [{"keys": ["rye bread"], "clicks": 3, "impressions": 60, "position": 1.5}], "responseAggregationType": "auto"})),
    (5, "st", json.dumps({"responseAggregationType": "auto"})),
    (6, "sp", "<html>Bad gateway</html>"),
    (7, "sp", json.dumps({"rows": [{"keys": ["http://host.example/Bread"], "clicks": 1.0, "ctr": 0.5, "impressions": 2.0, "position": 9.0}]})),
]


def write(folder, texts):
    for file_id, feed, text in texts:
        path = folder / f"feed={feed}" / f"report_date={DAY}" / f"landed_at={LANDED}".replace(":", "%3A") / f"file_id={file_id}"
        path.mkdir(parents=True)
        (path / "response.json").write_text(text, encoding="utf-8")
    return str(folder)


def test_rows_and_faults_of_responses(spark, tmp_path):
    traffic, search, faulty = responses.land_responses(spark, write(tmp_path, TEXTS))
    assert rows_of(traffic, "file_id", "row_no", "dimensions", "metric_names", "metric_values", "landed_at") == [
        (1, 0, ["/Bread/"], ["ga:sessions", "ga:pageviews"], [["1", "2"]], LANDED),
        (1, 1, ["/Tea?x=1"], ["ga:sessions", "ga:pageviews"], [["3", "4"], ["5", "1,000"]], LANDED),
        (1, 2, ["/Bread"], ["ga:sessions", "ga:pageviews"], [["7", "8"]], LANDED)]
    assert rows_of(search.na.fill(-1.0), "file_id", "feed", "report_date", "row_no", "keys", "clicks", "ctr") == [
        (4, "st", DAY, 0, ["rye bread"], 3.0, -1.0), (7, "sp", DAY, 0, ["http://host.example/Bread"], 1.0, 0.5)]
    assert rows_of(faulty, "file_id", "fault") == [(2, "unreadable"), (3, "no_rows"), (5, "no_rows"), (6, "unreadable")]


def test_loading_responses_twice_changes_nothing(spark, tmp_path):
    posts = spark.createDataFrame([(1, "http://host.example/Bread/"), (2, "/Tea")], "post_id long, permalink string")
    folder, root = write(tmp_path / "in", TEXTS), str(tmp_path / "facts")
    pages, queries = sync.page_table(spark, root), sync.query_table(spark, root)
    for _ in range(2):
        assert sync.load_responses(pages, queries, folder, posts).count() == 4
        facts = [r for r in rows_of(pages.rows().na.fill(-1.0), "page_id", "metric", "value") if r[2] != -1]
        # The later row of a page wins, and a value that is no plain number is unknown.
        assert facts == [(1, "clicks", 1.0), (1, "ctr", 0.5), (1, "impressions", 2.0), (1, "pageviews", 8.0), (1, "position", 9.0), (1, "sessions", 7.0),
                         (2, "sessions", 5.0)]
        assert rows_of(queries.rows().where("value is not null"), "query", "metric", "value") == [
            ("rye bread", "clicks", 3.0), ("rye bread", "impressions", 60.0), ("rye bread", "position", 1.5)]


def test_texts_are_parsed_once(spark, tmp_path):
    parts = responses.report_rows(responses.read_responses(spark, write(tmp_path, TEXTS)))
    assert not any("from_json" in part._jdf.queryExecution().toString() for part in parts)
