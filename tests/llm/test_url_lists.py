from datetime import datetime

from revlens.llm.url_lists import filter_captures

DAY = [datetime(2024, 1, d) for d in range(1, 29)]


def test_captures_meet_entries_active_at_fetch_time(spark):
    changes = spark.createDataFrame([
        ("spam", "bad.org", "add", DAY[3]), ("spam", "bad.org", "add", DAY[5]), ("spam", "bad.org", "remove", DAY[9]),
        ("spam", "bad.org", "add", DAY[14]), ("ads", "X.bad.org ", "add", DAY[0]), ("ads", "ok.org", "remove", DAY[0]),
        ("ads", None, "add", DAY[0]), ("ads", "org", "drop", DAY[0]), ("ads", "brief.org", "add", DAY[2]), ("ads", "brief.org", "remove", DAY[2]),
    ], "list_name string, domain string, action string, changed_at timestamp")
    cases = [
        ("http://bad.org/a", DAY[2], []), ("http://bad.org", DAY[3], ["spam"]), ("https://BAD.org:80/", DAY[8], ["spam"]),
        ("http://bad.org/", DAY[9], []), ("http://u@x.bad.org./?q", DAY[20], ["ads", "spam"]), ("http://x.bad.org", DAY[10], ["ads"]),
        ("http://notbad.org", DAY[20], []), ("http://ok.org", DAY[20], []), ("http://brief.org", DAY[2], []),
        (None, DAY[4], []), ("no url", DAY[4], []), ("http://bad.org", None, [])]
    rows = [(i, url, at, "x", True) for i, (url, at, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, fetched_at timestamp, host string, entries boolean")
    found = filter_captures(captures, changes).collect()
    assert len(found) == len(cases) + 1
    for row in found:
        assert row.lists == cases[row.page_id][2] and row.blocked == bool(row.lists), cases[row.page_id]
    assert filter_captures(captures.limit(0), changes.limit(0)).count() == 0
