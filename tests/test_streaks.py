"""Attendance reports on a few made-up days."""

from kestrel.operators.users import attendance_summary


def test_attendance_summary_needs_no_join(spark):
    flags = {1: [1, 1, 1, 0, 1, 1], 2: [0, 1, 0], 3: [0, 0], 4: [1]}
    rows = [(user, day, flag) for user, days in flags.items() for day, flag in enumerate(days)]
    days = spark.createDataFrame(rows, "user_id long, day int, flag int").selectExpr("user_id", "date_add(DATE'2022-01-01', day) login_date", "flag")
    got = attendance_summary(days)
    assert {tuple(r) for r in got.collect()} == {(1, 3, 2), (2, 1, 0), (3, 0, 0), (4, 1, 1)}
    assert "Join" not in got._jdf.queryExecution().toString()  # a join may send a table of all users through the driver
