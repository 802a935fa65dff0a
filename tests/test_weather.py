from quarry.plans import weather

SCHEMA = "station_id string, ymd int, measure_type string, temperature double"


def _readings(spark):
    rows = [
        ("A", 19010101, "TMIN", -25.0), ("A", 19010102, "TMIN", -9999.0), ("A", 19010103, "TMIN ", -300.0),
        ("A", 19010104, "tmin", -400.0), ("A", 19010230, "TMAX", 120.0), ("A", 19010105, "TMAX", None),
        ("B", 19010101, "TMAX", 50.0), ("B", 19010101, "TMAX", 50.0), ("B", 19010101, "PRCP", 3.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_and_substring_minimum(spark):
    r = _readings(spark)
    exact = {x.station_id: x.temperature for x in weather.station_extreme(r, "TMIN", lowest=True).collect()}
    sub = {x.station_id: x.temperature for x in weather.station_extreme(r, "TMIN", lowest=True, match="contains").collect()}
    assert exact == {"A": -25.0}          # station B has no TMIN; -9999 is missing
    assert sub == {"A": -300.0}           # 'TMIN ' counts, 'tmin' does not
    top = {x.station_id: x.temperature for x in weather.station_extreme(r, "TMAX", lowest=False).collect()}
    assert top == {"A": 120.0, "B": 50.0}  # impossible dates still count


def test_daily_weather_from_lines(spark, scratch):
    # Made-up station lines, some deliberately unusable.
    good = ["S1,19010101,TMAX,50.0,,,E,", "S1,19010101,tmax ,70.0", "S1,19010101,TMIN,-5.0,,,,", "S1,19010101,TMIN,-9,a", "S1,19010102,PRCP,0,,,,", "S1,19010102,PRCP,0,,,,"]
    bad = ["S1,19010230,TMAX,50.0", "S1,19010101,WIND,5", "S1,19010101,TMAX,-9999.0", "S1,19010101,TMAX,", "S1", "", "S2,x,TMIN,4"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "value string")
    for some in (lines.limit(3), lines):
        found = weather.load_daily_weather(some, scratch)
    assert sorted((r.station_id, str(r.day), r.tmax, r.tmin, r.tavg, r.prcp, r.snwd) for r in found.collect()) == [
        ("S1", "1901-01-01", 70.0, -9.0, None, None, None),
        ("S1", "1901-01-02", None, None, None, 0.0, None),
    ]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/quarantine").collect()) == sorted(bad)
