"""History requests fetched in passes."""

from airlake.plans.fetch_queue import landed_replies, request_states, run_pass


def service(status, retry=None):
    """A made-up service that gives cell 1 the final status at once and refuses all others."""

    def reply(lat, lon, start, end):
        if lat == 1.0:
            return 200, {}, "{}"
        return status, {} if retry is None else {"Retry-After": str(retry)}, "no"

    return reply


def test_refused_requests_wait_in_the_queue_and_ended_ones_are_not_sent_again(spark, scratch):
    plan = spark.createDataFrame([(1.0, 2.0, 0, 9), (3.0, 2.0, 0, 9), (3.0, 2.0, 10, 19)], "lat double, lon double, start_dt long, end_dt long")
    waits = []

    def states():
        return sorted((r["lat"], r["start_dt"], r["sends"], r["status"], r["outcome"]) for r in request_states(spark, plan, scratch).collect())

    assert states() == [(1.0, 0, 0, None, "open"), (3.0, 0, 0, None, "open"), (3.0, 10, 0, None, "open")]
    assert run_pass(spark, plan, service(429, 5), scratch, sleep=waits.append) == 3
    assert states() == [(1.0, 0, 1, 200, "fetched"), (3.0, 0, 1, 429, "open"), (3.0, 10, 1, 429, "open")]
    sent = landed_replies(spark, scratch).selectExpr("max(unix_timestamp(requested_at))").first()[0]
    assert run_pass(spark, plan, service(429), scratch, sleep=waits.append, clock=lambda: sent + 1.0) == 2
    assert run_pass(spark, plan, service(500), scratch, sleep=waits.append, clock=lambda: 0.0) == 2
    assert waits[0] == 4 and waits[1] > sent
    assert states() == [(1.0, 0, 1, 200, "fetched"), (3.0, 0, 3, 500, "skipped"), (3.0, 10, 3, 500, "skipped")]
    assert run_pass(spark, plan, service(200), scratch, sleep=waits.append) == 0
    assert landed_replies(spark, scratch).where("status = 200").count() == 1
