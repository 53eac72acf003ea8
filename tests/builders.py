"""Small hand-built inputs with the declared schemas."""

from __future__ import annotations

from clickscope import schemas


def actions(spark, rows: list[dict]):
    """Action rows from dicts; missing columns are null."""
    data = [tuple(r.get(c) for c in schemas.ACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.ACTIONS)


def users(spark, rows: list[dict]):
    data = [tuple(r.get(c) for c in schemas.USER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.USERS)


def tasks(spark, params: dict[int, str | None]):
    data = [(tid, f"task {tid}", "session_analysis", "NEW", None, None, None, p) for tid, p in params.items()]
    return spark.createDataFrame(data, schemas.TASKS)


def session_of(seconds: int, sid: str, day: str = "2026-03-02", start_hour: int = 10) -> list[dict]:
    """Two actions of one session, ``seconds`` apart, starting at ``start_hour``:00:00."""
    start = start_hour * 3600
    end = start + seconds
    def fmt(s: int) -> str:
        d = int(day[-2:]) + s // 86400
        s = s % 86400
        return f"{day[:-2]}{d:02d} {s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"
    return [{"date": day, "user_id": 1, "session_id": sid, "action_time": fmt(start)},
            {"date": day, "user_id": 1, "session_id": sid, "action_time": fmt(end)}]
