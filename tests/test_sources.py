"""Tests for reading uploads and CSV files and running SQL. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException, ParseException, PySparkException

from sensemill import StudyStore, open_study
from sensemill.ingest.conform import append_conformed
from sensemill.ingest.exports import load_coaching_exports, load_survey_exports
from sensemill.plans import timelines
from sensemill.sources import csv_files, uploads
from tests.builders import make_files_df, make_sqlite_file, write_files
from tests.support import sort_rows, collect_sorted_rows, utc

ANDROID_COLUMNS = "timestamp, data_type, data"
VALID_SQLITE_FILE = make_sqlite_file(ANDROID_COLUMNS, [(5, 902, "1")] * 200)
CSV_EDGE_CASE_TEXTS = [
    "".join(parts)
    for parts in product(
        ["", "a", " ", '"', ",", "\\", "\n", "\r", "#", "🙂"], repeat=3
    )
]
CSV_EDGE_CASE_TEXTS += [
    "\x00",
    "a\x00b",
    "\x00a",
    "\ufeffa",
    "\x1a",
    "\u2028",
    "\t",
    "null",
    "\\N",
    "x" * 2_000_000,
]


def to_csv_text(rows: list[tuple], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def test_uploads_without_events_report_status(spark):
    files = {
        "a.dbr": (b"", "no_events_table"),
        "b.dbr": (make_sqlite_file("x", table="other"), "no_events_table"),
        "c.dbr": (make_sqlite_file(ANDROID_COLUMNS), "empty"),
        "d.dbr": (b"x", "unreadable"),
        "e.dbr": (VALID_SQLITE_FILE[:1024], "unreadable"),
        "f.dbr": (VALID_SQLITE_FILE[:-3], "unreadable"),
        "g.dbr": (VALID_SQLITE_FILE[:-512] + b"\xff" * 512, "unreadable"),
        "h.dbr": (make_sqlite_file("timestamp, data", [(1, "1")]), "unreadable"),
        "i.db": (VALID_SQLITE_FILE, "unreadable"),
    }
    ignored_files = {"j.DBR": VALID_SQLITE_FILE, "k.dbr-journal": VALID_SQLITE_FILE}
    uploads_df = uploads.read_uploads(
        make_files_df(
            spark,
            {name: content for name, (content, _) in files.items()} | ignored_files,
        )
    )
    assert collect_sorted_rows(uploads_df, "upload", "row_no", "status") == [
        (name, 0, status) for name, (_, status) in files.items()
    ]


def test_read_uploads_selects_columns_by_name_and_preserves_row_order(spark):
    ios_db = make_sqlite_file(
        "USER_ID, extra, event_data, event_id, event_time, device_id",
        [
            ("z", 0, b"\xff\x00", 151, -1.5, 7),
            (None, 0, "ü", "151", "noon", None),
            ("a", 0, 1, 2**31, 3, "d"),
        ],
        extra_sql="CREATE INDEX covering ON events (user_id, event_data, event_id, event_time, device_id)",
    )
    wal_mode_db = ios_db[:18] + b"\2\2" + ios_db[20:]
    uploads_df = uploads.read_uploads(make_files_df(spark, {"a.db": wal_mode_db}))
    assert collect_sorted_rows(
        uploads_df,
        "row_no",
        "event_time",
        "event_id",
        "event_data",
        "device_id",
        "user_id",
    ) == [
        (1, -1.5, 151, b"\xff\x00", "7", "z"),
        (2, None, None, "ü".encode(), None, None),
        (3, 3.0, None, b"1", "d", "a"),
    ]


def test_lists_and_reads_uploads_with_special_characters_in_paths(spark, tmp_path):
    large_db = make_sqlite_file(
        ANDROID_COLUMNS, [(n, 902, "1") for n in range(1, 25_001)]
    )
    files = {
        "phone/a b/1_%41[x].dbr": large_db,
        "phone/_c/deep/_2.dbr": b"",
        "phone/loose.dbr": VALID_SQLITE_FILE,
    }
    files["phone/c/stray.tmp"] = b""
    raw_dir = write_files(tmp_path / "raw data", files)
    uploads_df = uploads.read_uploads(
        uploads.repartition_by_size(uploads.list_files(spark, raw_dir))
    )
    assert collect_sorted_rows(uploads_df.groupBy("upload").max("row_no")) == sort_rows(
        zip(files, (25_000, 0, 200))
    )
    assert uploads_df.filter("event_time = row_no").count() == 25_001
    processed_list_path = (
        write_files(
            tmp_path, {"done.txt": "/old/raw/phone/loose.dbr\nphone/a b/1_%41[x].dbr\n"}
        )
        + "/done.txt"
    )
    pending_df = uploads.pending(
        uploads.list_files(spark, raw_dir),
        uploads.read_upload_list(spark, processed_list_path),
    )
    assert collect_sorted_rows(pending_df, "upload", "platform") == [
        ("phone/_c/deep/_2.dbr", "android")
    ]


def test_survey_versions_are_unioned_by_name(store, tmp_path):
    exports = {
        "ema_old.csv": to_csv_text(
            [
                ("participantCode", "datestamp", "mood"),
                ("MC_1", "2024-03-10 02:30:00", 5),
            ],
            "\r\n",
        ),
        "new [2].csv": to_csv_text(
            [
                ("\ufeffdatestamp", "Q1.a[x]", "participantcode"),
                ("0000-00-00 00:00:00", "007", ""),
            ]
        ),
        "third.CSV": to_csv_text([("datestamp", "participantcode")]),
    }
    folder = write_files(tmp_path / "ema", exports)
    for _ in range(2):
        load_survey_exports(store, folder)
    assert store.read("ema").columns == [
        "version",
        "participantcode",
        "datestamp",
        "mood",
        "q1.a[x]",
    ]
    assert collect_sorted_rows(store.read("ema")) == [
        ("new [2]", None, None, None, "007"),
        ("old", "MC_1", datetime(2024, 3, 10, 2, 30), 5, None),
    ]
    write_files(tmp_path / "ema", {"bad.csv": "participantcode,mood\nMC_1,3\n"})
    with pytest.raises(ValueError, match="datestamp"):
        load_survey_exports(store, folder)
    write_files(
        tmp_path / "ema", {"bad.csv": "participantcode,datestamp,mood\nMC_1,,3.5\n"}
    )
    with pytest.raises(PySparkException, match="export_types"):
        load_survey_exports(store, folder)
    assert store.read("ema").count() == 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_coaching_exports_preserve_text(store, tmp_path, line_end):
    messages = list(enumerate(CSV_EDGE_CASE_TEXTS))
    header = ("_id", "participant", "name", "value", "formerVariableValues")
    variable_row = (
        "v",
        "ObjectId(a)",
        "$endOfRehaDay",
        "3.4.2024",
        "x" + "🙂" * 10_000,
    )
    exports = {
        "Dialog-Messages.csv": to_csv_text(
            [("sent_ms", "message"), *messages], line_end
        ),
        "Participant.csv": to_csv_text(
            [("_id", "nickname"), ("ObjectId(a)", "MC_1001")]
        ),
        "ParticipantVariableWithValue.csv": to_csv_text([header, variable_row]),
    }
    written_tables = load_coaching_exports(
        store, write_files(tmp_path / "coach", exports)
    )
    assert (
        sorted(written_tables)
        == store.tables()
        == ["coach_accounts", "coach_variables", "dialog_messages", "start_times"]
    )
    assert collect_sorted_rows(store.read("dialog_messages")) == [
        (number, text or None) for number, text in messages
    ]
    assert collect_sorted_rows(store.read("coach_variables"), "former_values") == [
        ("🙂" * 10_000,)
    ]
    assert collect_sorted_rows(store.read("start_times")) == [("a", date(2024, 4, 3))]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_into_partitions(spark, tmp_path, line_end):
    texts = [text[:3000] for text in CSV_EDGE_CASE_TEXTS] + [
        "many\nlines" * 2000,
        '"\n' * 3000,
        "last",
    ]
    rows = [(number, text, text[::-1]) for number, text in enumerate(texts)]
    write_files(
        tmp_path,
        {
            "large.csv": to_csv_text([("N", "A.b\nc", "Reversed"), *rows], line_end)
            + line_end
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    export_df = csv_files.read_export(
        session, str(tmp_path / "large.csv"), {"n": "int"}
    )
    assert (
        export_df.columns == ["n", "a.b\nc", "reversed"]
        and export_df.rdd.getNumPartitions() > 10
    )
    assert collect_sorted_rows(export_df) == [
        (number, text or None, reversed_text or None)
        for number, text, reversed_text in rows
    ]


def write_csv_layout(folder, layout: str, records: list[str], line_end: str) -> str:
    """Write the records as a single CSV file, a gzipped file, or one part file per record, and return the path."""

    def encode_csv(file_records: list[str]) -> bytes:
        return line_end.join(['\ufeff"Text",n', *file_records, ""]).encode()

    files_by_layout = {
        "file": {"export.csv": encode_csv(records)},
        "compressed": {"export.csv/part.csv.gz": gzip.compress(encode_csv(records))},
        "parts": {
            f"export.csv/{n:03}.csv": encode_csv([record])
            for n, record in enumerate(records)
        },
    }
    return write_files(folder, files_by_layout[layout]) + "/export.csv"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "layout, block_bytes",
    [("file", 2**20), ("file", 9), ("compressed", 9), ("parts", 2**20)],
)
def test_csv_parsing_is_independent_of_split_size_layout_and_line_endings(
    spark, tmp_path, layout, block_bytes, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))

    def write_and_read(name: str, records: list[str]) -> list[tuple]:
        path = write_csv_layout(tmp_path / name, layout, records, line_end)
        return csv_files.read_export(session, path, {"n": "int"}).collect()

    valid_records = [
        'my 5" phone,1',
        '"a\r\nb",2',
        '"a\n""\n,""b\r",3',
        "\ufeffx,4",
        '"",5',
    ]
    assert write_and_read("good", valid_records) == [
        ('my 5" phone', 1),
        ("a\r\nb", 2),
        ('a\n"\n,"b\r', 3),
        ("\ufeffx", 4),
        (None, 5),
    ]
    for name, malformed_record in {"short": "x", "long": "x,6,y"}.items():
        with pytest.raises(PySparkException, match=f"{name}.*Expected 2 columns"):
            write_and_read(name, [*valid_records, malformed_record])


def test_null_bytes_in_long_values_do_not_break_delimiter_parsing(spark, tmp_path):
    rows = [
        ("x" * (40 + n % 9) + "\x00" + "y" * (n % 7), "z," * 20 + "\x00" * (n % 5))
        for n in range(20_000)
    ]
    path = (
        write_files(tmp_path, {"export.csv": to_csv_text([("a", "b"), *rows])})
        + "/export.csv"
    )
    assert collect_sorted_rows(csv_files.read_export(spark, path, {})) == sort_rows(
        rows
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    path = write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"})
    with pytest.raises(PySparkException, match="header"):
        csv_files.read_export(spark, path, {}).collect()


def test_coaching_export_cannot_overwrite_sensor_table(store, tmp_path):
    with pytest.raises(ValueError, match="location"):
        load_coaching_exports(
            store, write_files(tmp_path / "coach", {"Location.csv": "a\n1\n"})
        )


def test_extract_round_trips(spark, tmp_path):
    timestamps = [
        *map(
            utc,
            [
                "2024-10-27 00:30:00.000001",
                "2024-10-27 01:30",
                "2024-11-03 06:30",
                "1850-01-01",
            ],
        ),
        None,
    ]
    floats = [0.1 + 0.2, 1e-300, float("inf"), None]
    rows = [
        (text, timestamps[n % 5], floats[n % 4], Decimal("-0.000001"), n % 2 == 0)
        for n, text in enumerate([*CSV_EDGE_CASE_TEXTS, None])
    ]
    schema = (
        "text string, at timestamp, number double, degrees decimal(9,6), flag boolean"
    )
    df = spark.createDataFrame(rows, schema)
    csv_files.write_extract(df, str(tmp_path / "out"), upper_case=True)
    assert collect_sorted_rows(
        csv_files.read_extract(spark, str(tmp_path / "out"), df.schema)
    ) == sort_rows(rows)


def test_builds_charts_from_extracts_with_local_timestamps(spark, tmp_path):
    extracts = {
        "roster.csv": "nickname,USER_ID\nearly,a\nnobody,\nlate,a\nquiet,q\n",
        "activity.csv": "timestamp,user_id\n2024-01-01 23:30:00,a\n2024-01-01 23:30:00,a\n",
        "location.csv": "user_id,timestamp\nunlisted,2024-01-01 10:00:00\na,\n",
        "bluetooth.csv": "USER_ID,TIMESTAMP\na,2024-01-03 00:30:00\n",
    }
    folder = write_files(tmp_path / "extracts", extracts)
    assert collect_sorted_rows(
        timelines.event_timeline(spark, folder, str(tmp_path / "timeline")),
        "nickname",
        "timestamp",
    ) == [
        ("late", utc("2024-01-01 22:30")),
        ("late", utc("2024-01-01 22:30")),
        ("late", utc("2024-01-02 23:30")),
    ]
    grid = collect_sorted_rows(timelines.daily_count_grid(spark, folder))
    assert [n for *_, n in grid] == [2, 0, 0, 0, 0, 1, 0, 0, 0] and grid[0][3] == date(
        2024, 1, 1
    )


def test_sql_binds_parameters_and_raises_on_invalid_queries(spark, odd_dump):
    study = open_study(spark.newSession(), str(odd_dump))
    count = study.sql(
        "SELECT count(*) FROM SCREEN WHERE user_id = :account", account="acc1"
    ).first()[0]
    assert (
        count
        == study.records().filter("sensor = 'SCREEN' AND user_id = 'acc1'").count()
        > 0
    )
    with pytest.raises(ParseException):
        study.sql("SELEC 1")
    with pytest.raises(AnalysisException):
        study.sql("SELECT * FROM gyroscope")


def test_sql_is_scoped_to_study_and_preserves_session_views(spark, tmp_path):
    session = spark.newSession()
    store = StudyStore(session, str(tmp_path / "store"))
    count_query = "SELECT count(*) FROM screen"
    store.append("screen", session.range(3))
    store.append("sms", session.range(4))
    session.range(7).createTempView("sms")
    study = open_study(session, store.root.path)
    assert collect_sorted_rows(
        study.sql(f"{count_query} UNION ALL SELECT count(*) FROM sms")
    ) == [(3,), (4,)]
    with pytest.raises(AnalysisException):
        study.sql("SELECT colour FROM sms")
    assert session.table("sms").count() == 7
    store.drop("screen")
    for study_without_screen in (study, open_study(session, str(tmp_path / "empty"))):
        with pytest.raises(AnalysisException):
            study_without_screen.sql(count_query)
