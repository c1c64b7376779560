"""Messages and CSV archives from files written by the test."""

import os

import pytest

from fleetlake.plans.logs import load_log_archive
from fleetlake.session import new_path
from fleetlake.streaming.messages import ingest_equipment_messages

#: Made-up payloads, whole and broken.
PAYLOADS = {
    '{"time":"t1","DeviceId":7,"sensor1":1.5,"isFail":true,"other":[1]}': ("t1", 7, 1.5, True, True),
    '{"DeviceId":7,"sensor1":2}': (None, 7, 2.0, None, True),
    '{}': (None, None, None, None, True),
    '{"time":"t2","DeviceId":7,"sensor1":1.5': (None, None, None, None, False),
    '[{"DeviceId":1}]': (None, None, None, None, False),
    'null': (None, None, None, None, False),
    '{"DeviceId":1} {': (None, None, None, None, False),
}


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_messages_of_any_format_survive_a_restart(spark, fmt):
    path, out = new_path(spark, "source"), new_path(spark, "ingested")
    schema = "value string" if fmt == "text" else "value binary"
    payloads = list(PAYLOADS)
    for number, some in enumerate([payloads[:4], payloads[4:], payloads[:1]]):
        rows = spark.createDataFrame([(p,) for p in some], "value string").selectExpr(f"CAST(value AS {schema.split()[1]}) AS value")
        rows.write.format(fmt).save(f"{path}/zone={number}/deep")
        result = ingest_equipment_messages(spark, fmt, {"path": path, "recursiveFileLookup": "true"}, schema, out=out)
    got = [(r["time"], r["DeviceId"], r["sensor1"], r["isFail"], r["valid"]) for r in result.collect()]
    assert sorted(got, key=str) == sorted([*PAYLOADS.values(), PAYLOADS[payloads[0]]], key=str)
    errors = spark.read.option("recursiveFileLookup", "true").text(f"{out}/errors").collect()
    assert {r[0] for r in errors} == {p for p, fields in PAYLOADS.items() if not fields[-1]}


def test_quoted_fields_are_read_exactly(spark, tmp_path):
    messages = ['plain', ' outer spaces ', 'a,b', 'say "x"', 'line\nbreak\r\nand\rmore\n', '\\ back\\"slash\\', '"', ',', None, '', '\n', 'é log_time,log_group,message']
    for day, part in enumerate((messages[:5], messages[5:])):
        os.makedirs(tmp_path / f"d{day}" / "deep")
        with open(tmp_path / f"d{day}" / "deep" / "logs.csv", "w", newline="", encoding="utf-8") as file:
            file.write("log_time,log_group,message\n")
            for m in part:
                field = "" if m is None else '"' + m.replace('"', '""') + '"' if not m or set(m) & set(',"\r\n') else m
                file.write(f"2025-01-0{day + 1}T10:00:00.000123Z,app,{field}\n")
    (tmp_path / "notes.txt").write_text("not,a,record\n")
    got = load_log_archive(spark, str(tmp_path)).selectExpr("unix_micros(log_time) % 1000000 AS us", "log_group", "message").collect()
    assert sorted((r["message"] for r in got), key=str) == sorted(messages, key=str)
    assert {(r["us"], r["log_group"]) for r in got} == {(123, "app")}
