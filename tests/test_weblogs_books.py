"""Access-log and corpus jobs against reference SQL, plus hand-built vectors."""

from __future__ import annotations

import os

import pytest

from quarry.plans import books, weblogs
from tests.conftest import assert_same

ORACLES = [
    ("access_log_ingest", weblogs.access_log_ingest_job, weblogs.ACCESS_LOG_INGEST_SQL, False),
    ("access_log_rejects", weblogs.access_log_rejects_job, weblogs.ACCESS_LOG_REJECTS_SQL, False),
    ("client_traffic", weblogs.client_traffic_job, weblogs.CLIENT_TRAFFIC_SQL, True),
    ("top_clients_by_bytes", weblogs.top_clients_by_bytes_job, weblogs.TOP_CLIENTS_BY_BYTES_SQL, True),
    ("page_errors", weblogs.page_errors_job, weblogs.PAGE_ERRORS_SQL, True),
    ("browser_counts", weblogs.browser_counts_job, weblogs.BROWSER_COUNTS_SQL, False),
    ("bytes_by_browser_class", weblogs.bytes_by_browser_class_job, weblogs.BYTES_BY_BROWSER_CLASS_SQL, False),
    ("client_daily_traffic", weblogs.client_daily_traffic_job, weblogs.CLIENT_DAILY_TRAFFIC_SQL, False),
    ("longest_word", books.longest_word_job, books.LONGEST_WORD_SQL, False),
    ("longest_word_per_book", books.longest_word_per_book_job, books.LONGEST_WORD_PER_BOOK_SQL, False),
    ("client_sessions", weblogs.client_sessions_job, weblogs.CLIENT_SESSIONS_SQL, False),
    ("word_counts", books.word_counts_job, books.WORD_COUNTS_SQL, True),
    ("book_line_stats", books.book_line_stats_job, books.BOOK_LINE_STATS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, duck, folder, name, job, sql, ordered):
    assert_same(job(spark, folder), duck, sql, ordered)


def _log(spark, lines):
    return spark.createDataFrame([("f", l) for l in lines], "log_file string, line string")


def _entry(client, nbytes, agent):
    return f'{client} - - [01/Jan/2024:00:00:00 +0000] "GET /view HTTP/1.1" 200 {nbytes} "-" "{agent}"'


def test_client_traffic_leaves_out_answers_without_bytes(spark):
    """Made-up log lines: one client with and without sizes, one address, one client without any, and broken lines."""
    firefox, explorer = "Mozilla/5.0 (X11; Linux x86_64; rv:115.0) Gecko/20100101 Firefox/115.0", "Mozilla/4.0 (compatible; MSIE 8.0)"
    lines = _log(spark, [_entry("ip901", size, firefox) for size in (1200, "-", 300, 0)]
                 + [_entry("192.0.2.44", 8192, explorer), _entry("ip7", "-", "curl/8.5"), "# rotated", _entry("ip7", 1, "")[:30]])
    assert [tuple(r) for r in weblogs.client_traffic(lines).collect()] == [("192.0.2.44", 8192.0, 8192), ("ip901", 500.0, 1500)]
    counts = {r.browser_class: r.lines for r in weblogs.browser_counts(lines).collect()}
    assert counts == {"IE": 1, "FIREFOX": 3, "OTHER": 0}  # of the lines with a size
    assert [tuple(r) for r in weblogs.ingest_counts(lines).collect()] == [(6, 2)]
    assert sorted(r.line for r in weblogs.access_log_rejects(lines).collect()) == ["# rotated", _entry("ip7", 1, "")[:30]]


def test_browser_counts_zero_filled_on_empty(spark):
    counts = {r.browser_class: r.lines for r in weblogs.browser_counts(_log(spark, ["nothing"])).collect()}
    assert counts == {"IE": 0, "FIREFOX": 0, "OTHER": 0}


def test_page_errors_take_whole_requests_only(spark):
    rest = ' 10 "-" "made-up agent"'
    lines = [f'{client} - - [01/Jan/2024:00:00:00 +0000] "{request}" {status}' + rest for client, request, status in [
        ("a", "GET /x?q=1 HTTP/1.1", 404), ("a", "GET /x HTTP/1.1", 500), ("b", "GET /x HTTP/1.1", 200), ("b", "GET /X HTTP/1.1", 399),
        ("b", "GET ?q HTTP/1.1", 599), ("b", "GET /x", 404), ("b", "GET  /x HTTP/1.1", 404), ("b", "GET /x HTTP/1.1 more", 404)]]
    assert [tuple(r) for r in weblogs.page_errors(_log(spark, lines)).collect()] == [("/x", 3, 2, 2 / 3, 1), ("", 1, 1, 1.0, 1)]


def test_client_traffic_files(spark, folder, tmp_path):
    out = str(tmp_path / "ct")
    result, browsers = weblogs.client_traffic_report(spark, folder, out)
    assert sorted(browsers.collect()) == sorted(weblogs.browser_counts_job(spark, folder).collect())
    csv_parts = [p for p in os.listdir(f"{out}/client_traffic_csv") if p.startswith("part-")]
    assert len(csv_parts) == 1
    with open(f"{out}/client_traffic_csv/{csv_parts[0]}") as fh:
        first = fh.readline().strip().split(",")
    top = result.first()
    assert first[0] == top.client and int(first[2]) == top.total_bytes
    seq = spark.sparkContext.sequenceFile(f"{out}/client_traffic_seq").collectAsMap()
    assert seq[top.client] == f"{top.mean_bytes},{top.total_bytes}"
    assert len(seq) == result.count()


def test_longest_word_vectors(spark, tmp_path):
    def run(rows):
        df = spark.createDataFrame([("b", i, l) for i, l in enumerate(rows)], "book_id string, line_no long, line string")
        return [tuple(r) for r in books.longest_word(df).collect()]
    assert run(["bbb AAA"]) == [(3, "aaa")]
    assert run(["...", "  "]) == []
    assert run(["Étion"]) == [(4, "tion")]
    assert run(["ABC abd", "ABD"]) == [(3, "abc")]
    df = spark.createDataFrame([("b", 1, "Unenforceability rules")], "book_id string, line_no long, line string")
    books.write_longest_word(books.longest_word(df), str(tmp_path / "lw"))
    part = [p for p in os.listdir(tmp_path / "lw") if p.startswith("part-")][0]
    assert (tmp_path / "lw" / part).read_text() == "16\tunenforceability\n"


def test_longest_word_ignores_case(spark):
    rows = [("b", 1, "Mixed CASE wordsHere"), ("b", 2, "zz_top")]
    df = spark.createDataFrame(rows, "book_id string, line_no long, line string")
    up = spark.createDataFrame([(b, n, l.upper()) for b, n, l in rows], "book_id string, line_no long, line string")
    assert books.longest_word(df).collect() == books.longest_word(up).collect()


def test_other_log_layouts_by_pattern(spark):
    lines = _log(spark, ["agent=Lynx/2.9 size=77 from=ip5", "agent=Lynx/2.9 size=? from=ip5"])
    got = weblogs.access_log_ingest(lines, r"^agent=(\S+) size=(\d+) from=(\S+)$", client=3, nbytes=2, agent=1).collect()
    assert [tuple(r) for r in got] == [("f", "ip5", 77, "Lynx/2.9")]
