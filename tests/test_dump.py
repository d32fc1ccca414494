"""Test CSV dump export and import. The malformed records are synthetic."""

from datetime import datetime
from itertools import product

from caseloom.schema import VALUES
from caseloom.sources.dump import import_dump, write_dump
from caseloom.sources.store import open_tracker
from tests.compare import assert_same_rows
from tests.messy import EDGE_CASE_TEXTS
from tests.records import Records

HEADER = ",".join(VALUES.columns)


def test_round_trip_is_lossless(spark, tmp_path, output):
    texts = EDGE_CASE_TEXTS + [
        "".join(chars) for chars in product('\\n0"\n\r, ', repeat=4)
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime.max,
    ]
    records = Records()
    for index, text in enumerate(texts):
        flag = [True, False, None][index % 3]
        timestamp = timestamps[index % len(timestamps)]
        records[VALUES].append(
            (
                2**63 - 1 - index,
                -(2**63),
                text,
                flag,
                texts[index - 1],
                timestamp,
                timestamp,
            )
        )
    expected = list(records[VALUES])
    records[VALUES].extend(expected[:5])

    write_dump(
        open_tracker(spark, records.export(tmp_path)).values, str(tmp_path / "dump")
    )
    result = import_dump(spark, str(tmp_path / "dump"), output)
    assert_same_rows(result.accepted, expected)
    assert result.quarantined.isEmpty()
    (dump_file,) = (tmp_path / "dump").glob("*.csv")
    assert dump_file.read_bytes().count(b"\n") == 1 + len(records[VALUES])


def test_quarantines_invalid_records(spark, tmp_path, output):
    malformed = [
        "x,1,a,true,,,",
        "2,1,a,maybe,,,",
        "3,1,a,true,,today,",
        "4,1,a",
        '5,1,"open,true,,,',
        "6,1,,,,,,extra",
    ]
    missing_key = ",1,a,true,,,"
    valid = '1,1,"",false,,2024-01-31 10:00:00,'
    (tmp_path / "dump.csv").write_text(
        "\n".join([HEADER, *malformed, missing_key, valid])
    )
    result = import_dump(spark, str(tmp_path / "dump.csv"), output)
    assert_same_rows(
        result.accepted, [(1, 1, "", False, None, datetime(2024, 1, 31, 10), None)]
    )
    expected_errors = [
        ("missing_key", None),
        *(("malformed", line) for line in malformed),
    ]
    assert_same_rows(result.quarantined.select("problem", "record"), expected_errors)


def test_reads_plain_multiline_csv(spark, tmp_path, output):
    (tmp_path / "dump.csv").write_bytes(
        f'{HEADER}\n1,1,"a\r\n""b""\n\\n",true,"",,\n'.encode()
    )
    result = import_dump(spark, str(tmp_path / "dump.csv"), output, multiline=True)
    assert_same_rows(result.accepted, [(1, 1, 'a\r\n"b"\n\\n', True, "", None, None)])
