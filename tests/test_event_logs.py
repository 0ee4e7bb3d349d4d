"""Page flow and the replay of text files. The logs, the cut-off one too, are made up for the tests."""

import json

from retailstream.plans.pages import page_flow
from retailstream.sources.feeds import stream_log_lines
from retailstream.streaming.job import JobContext, StreamOptions
from retailstream.streaming.log_files import LogFileReplayer, replay_log_files
from retailstream.streaming.logs import LOG_TOPICS
from tests.feeds import at, drop_last_commits, write_feeds

MIDNIGHT_MS = 1_742_342_400_000
HALF_HOUR_MS = 1_800_000


def log(ts: object, mid: str | None = "a", **fields: object) -> str:
    return json.dumps({"common": {"mid": mid}, "ts": ts, **fields}, ensure_ascii=False)


def view(ts: object, page_id: str | None, stay_ms: object = 1, **fields: object) -> str:
    return log(ts, page={"page_id": page_id, "stay_ms": stay_ms}, **fields)


def test_page_flow_orders_views_by_event_time_across_midnight(spark, tmp_path):
    bodies = [
        view(MIDNIGHT_MS + HALF_HOUR_MS - 1, "basket", "20"),
        view(str(MIDNIGHT_MS - 1), "home", 5, start=""),
        view(MIDNIGHT_MS - 1, "home", 999),
        view(MIDNIGHT_MS + 2 * HALF_HOUR_MS, "", -4),
        view(MIDNIGHT_MS, "basket", 1_000_000_000, mid=""),
        view(MIDNIGHT_MS, "startup", start={}),
        view(MIDNIGHT_MS, "no device", mid=None),
        view(MIDNIGHT_MS * 1000, "microseconds"),
        view(MIDNIGHT_MS, None),
    ]
    data_dir = write_feeds(
        tmp_path, app_log=[at(second, body=body) for second, body in enumerate(bodies)]
    )
    assert set(page_flow(spark, data_dir).collect()) == {
        ("2025-03-18", "home", "basket", 1, 1, 5),
        ("2025-03-19", "basket", None, 2, 2, 20),
        ("2025-03-19", "", None, 1, 1, 0),
    }


def test_replay_routes_and_counts_each_line_exactly_once(spark, tmp_path, capsys):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    startup = log(MIDNIGHT_MS + 9, start={})
    earlier_startup = log(MIDNIGHT_MS + 2, start={})
    event = view(MIDNIGHT_MS, "首页")
    log_dir.mkdir()
    (log_dir / "monday.log").write_text(
        f'{startup}\n{startup}\n{{"cut\n{event}\n', encoding="utf-8"
    )
    assert replay_log_files(spark, str(log_dir), str(output_dir)).collect() == [
        ("2025-03-19", "a", 2, 1, MIDNIGHT_MS + 9)
    ]

    drop_last_commits(output_dir / "progress")
    (log_dir / "tuesday.log").write_text(
        f"{earlier_startup}\n{event}", encoding="utf-8"
    )
    activity = replay_log_files(
        spark, str(log_dir), str(output_dir), options=StreamOptions(print_rows=5)
    )
    assert activity.collect() == [("2025-03-19", "a", 3, 2, MIDNIGHT_MS + 2)]
    assert earlier_startup in capsys.readouterr().out

    context = JobContext(spark, str(output_dir))
    routed = {
        name: sorted(row.body for row in context.broker.read(topic).collect())
        for name, topic in LOG_TOPICS.items()
    }
    assert routed == {
        "startup": [earlier_startup, startup, startup],
        "event": [event, event],
    }
    quarantine = LogFileReplayer(
        context, stream_log_lines(spark, str(log_dir))
    ).quarantine
    assert quarantine.read().select("raw").collect() == [('{"cut',)]
