"""End-to-end run over a small hand-written delivery of every raw file format.
All names and values are invented for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.plans import ingest

FILES = {
    "circuits.csv": """circuit_id,circuit_ref,name,location,country,lat,lng,alt,url
1,north,"North Ring, Long Loop",Norvik,Aland,60.1,19.9,12,u
2,bay,Bay Circuit,Portlow,Beland,-33.5,151.2,\\N,u
""",
    "races.csv": """race_id,year,round,circuit_id,name,date,time,url
1,2019,1,1,North Grand Prix,2019-05-12,\\N,u
2,2020,1,1,North Grand Prix,2020-07-05,13:10:00,u
3,2020,2,2,Bay Grand Prix,2020-07-12,14:00:00,u
4,2020,3,99,Lost Grand Prix,2020-08-02,12:00:00,u
""",
    "constructors.json": """{"constructor_id":1,"constructor_ref":"apex","name":"Apex","nationality":"A","url":"u"}
{"constructor_id":2,"constructor_ref":"bolt","name":"Bolt","nationality":"B","url":"u"}
{"constructor_id":3,"constructor_ref":"comet","name":"Comet","nationality":"A","url":"u"}
""",
    "drivers.json": """{"driver_id":1,"driver_ref":"stone","number":7,"code":"STO","name":{"forename":"Ada","surname":"Stone"},"dob":"1990-01-31","nationality":"A","url":"u"}
{"driver_id":2,"driver_ref":"reed","number":"\\\\N","code":"\\\\N","name":{"forename":"Ben","surname":"Reed"},"nationality":"B"}
{"driver_id":3,"driver_ref":"vale","name":{"forename":"Cy","surname":"Valé"},"nationality":"A"}
{"driver_id":4,"driver_ref":"moor","name":{"forename":"Di","surname":"Moor"},"nationality":"B"}
{"driver_id":5,"driver_ref":"park","name":{"forename":"Eli","surname":"Park"},"nationality":"A"}
{"driver_id":6,"driver_ref":"fay","name":{"forename":"Fay"},"nationality":"B"}
""",
    "results.json": """{"result_id":1,"race_id":1,"driver_id":1,"constructor_id":1,"number":70,"grid":2,"position":1,"position_text":"1","position_order":1,"points":12.5,"laps":30,"time":"45:00.000","milliseconds":2700000,"fastest_lap":21,"rank":1,"fastest_lap_time":"1:28.100","fastest_lap_speed":"210.500","status_id":1}
{"result_id":2,"race_id":2,"driver_id":1,"constructor_id":1,"position":1,"points":25}
{"result_id":3,"race_id":2,"driver_id":2,"constructor_id":2,"position":2,"points":15}
{"result_id":4,"race_id":2,"driver_id":3,"constructor_id":3,"position":3,"points":10}
{"result_id":5,"race_id":2,"driver_id":4,"constructor_id":3,"position":4,"points":8}
{"result_id":6,"race_id":2,"driver_id":5,"constructor_id":1,"position":5,"points":4}
{"result_id":7,"race_id":2,"driver_id":6,"constructor_id":2,"position":"\\\\N","position_text":"R","points":0}
{"result_id":8,"race_id":3,"driver_id":5,"constructor_id":2,"position":1,"points":20}
{"result_id":9,"race_id":3,"driver_id":2,"constructor_id":2,"position":2,"points":10}
{"result_id":10,"race_id":3,"driver_id":4,"constructor_id":3,"position":3,"points":10}
{"result_id":11,"race_id":3,"driver_id":3,"constructor_id":3,"position":4,"points":8}
{"result_id":12,"race_id":3,"driver_id":1,"constructor_id":1,"position":null,"position_text":"R","points":0}
{"result_id":13,"race_id":4,"driver_id":1,"constructor_id":1,"position":1,"points":25}
{"result_id":14,"race_id":99,"driver_id":1,"constructor_id":1,"position":1,"points":25}
{"result_id":15,"race_id":3,"driver_id":99,"constructor_id":1,"position":5,"points":4}
{"result_id":16,"race_id":3,"driver_id":6,"constructor_id":99,"position":6,"points":2}
""",
    "pit_stops.json": """[
  {"race_id":2,"driver_id":1,"stop":1,"lap":1,"time":"13:11:30","duration":22.125,"milliseconds":22125},
  {"race_id":2,"driver_id":1,"stop":2,"lap":2,"time":"13:13:20","duration":"1:02.500","milliseconds":62500}
]
""",
    "lap_times/lap_times_split_1.csv": "2,1,1,1,1:31.250,91250\n2,1,2,1,1:29.000,89000\n",
    "lap_times/lap_times_split_2.csv": "2,2,1,2,1:32.000,92000\n",
    "lap_times/other.csv": "9,9,9,9,9:59.000,599000\n",
    "qualifying/part_1.json": """[
  {"qualify_id":1,"race_id":2,"driver_id":1,"constructor_id":1,"number":7,"position":1,"q1":"1:27.000","q2":"1:26.500","q3":"1:26.000"}
]
""",
    "qualifying/part_2.json": """[
  {"qualify_id":2,"race_id":2,"driver_id":2,"constructor_id":2,"number":8,"position":2,"q1":"1:28.000","q2":"\\\\N"}
]
""",
}

LOAD = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def layers(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    raw = f"{root}/raw"
    for rel, text in FILES.items():
        path = os.path.join(raw, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    processed, pres = f"{root}/processed", f"{root}/presentation"
    counts = ingest.ingest_all(spark, raw, processed, label="golden", load_time=LOAD)
    return {"raw": raw, "processed": processed, "presentation": pres, "counts": counts}


def test_row_counts(layers):
    counts = {r["table_name"]: r["rows_written"] for r in layers["counts"].collect()}
    assert counts == {"circuits": 2, "race": 4, "constructors": 3, "drivers": 6, "results": 16,
                      "pit_stops": 2, "lap_times": 3, "qualifying": 2}


EXPECTED_DRIVERS_2020 = [
    (2020, "Ada Stone", "A", "Apex", 25.0, 1, 1),
    (2020, "Ben Reed", "B", "Bolt", 25.0, 0, 2),
    (2020, "Eli Park", "A", "Bolt", 20.0, 1, 3),
    (2020, "Cy Valé", "A", "Comet", 18.0, 0, 4),
    (2020, "Di Moor", "B", "Comet", 18.0, 0, 4),
    (2020, "Eli Park", "A", "Apex", 4.0, 0, 6),
    (2020, None, "B", "Bolt", 0.0, 0, 7),
]
