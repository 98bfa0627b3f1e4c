"""Test that mixed input files are classified, loaded exactly once and audited.

The files written by these tests are synthetic, and some are deliberately malformed.
"""

import os

import pytest

from spendpanel import cli
from spendpanel.plans.deliveries import intake
from spendpanel.plans.deliveries.intake import (
    create_folder_source,
    create_text_source,
    ingest_files,
)
from spendpanel.sources.maintained import MaintainedTable
from spendpanel.sources.store import Store
from tests.delivered_files import BOM, summarize_delivered_files, election_rows
from tests.helpers import assert_same_rows
from tests.odd_rows import make_ledger_line

FILE_TEXT_SCHEMA = "source string, file_id long, file_name string, file_text string"
LEDGER_HEADER = ",".join("x" * 23)
LEDGER_CSV = f"{LEDGER_HEADER}\n{make_ledger_line(revenue='0.10')}\n{make_ledger_line(revenue='0.20')}"
ELECTION_CSV = (
    f'{BOM}Partikode;"\tAntall mandater";Kommunenavn\r\nA;1.000,5;Aby\r\n\r\nH;2'
)
COSTS_CSV = (
    'X2020,Municipality,2020,2019\n"1,5",Sum,100,1 000\n.,0001 Aby,100,NA\n"a,b,c,d'
)
# Each file's text, kind, accepted line count, rejected line count and control total.
MIXED_FILE_CASES = [
    ("", "unknown", 0, 0, 0.0),
    (ELECTION_CSV, "election", 1, 1, 1000.5),
    (COSTS_CSV, "cost", 2, 1, 1001.5),
    (LEDGER_CSV, "ledger", 2, 0, 0.3),
    (f"Municipality,2019{',' * 21}\n0001 Aby,7{',' * 21}", "cost", 1, 0, 7.0),
    (
        "Municipality,2019,;Kommunenavn;Partikode;Antall mandater\n",
        "election",
        0,
        0,
        0.0,
    ),
    ("Municipality,x2019\n0001 Aby,1", "unknown", 0, 1, 0.0),
    (f"\n{LEDGER_HEADER}\n ", "unknown", 0, 2, 0.0),
    (f'{LEDGER_HEADER}"', "unknown", 0, 0, 0.0),
]


def write_file_with_mtime(folder, name, text, mtime):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    os.utime(folder / name, (mtime, mtime))


def test_ingestion_is_idempotent_and_audits_all_delivery_tables(
    spark, data_dir, duck, tmp_path
):
    for _ in range(2):
        audit_df = intake.delivery_intake(spark, data_dir, str(tmp_path))
    expected = summarize_delivered_files(duck)
    assert_same_rows(audit_df, expected)
    assert {row[2] for row in expected} == {*intake.ROW_PARSERS_BY_KIND, "unknown"}
    election_file_ids = {
        file_id for _, file_id, kind, *_ in expected if kind == "election"
    }
    loaded_df = (
        Store(spark, tmp_path).maintained("intake_election").read().drop("source")
    )
    assert_same_rows(
        loaded_df, [row for row in election_rows(duck) if row[0] in election_file_ids]
    )


@pytest.mark.parametrize("on_storage", [False, True])
def test_mixed_files_are_loaded_or_quarantined(
    spark, table, tmp_path, settings, monkeypatch, on_storage
):
    monkeypatch.setattr("spendpanel.sources.text_files._LINES_PER_BLOCK", 2)
    files = [
        ("inbox", n, f"{n} å+.csv", text)
        for n, (text, *_) in enumerate(MIXED_FILE_CASES, 1)
    ]
    source = create_text_source(table(FILE_TEXT_SCHEMA, files))
    store = Store(spark)
    if on_storage:
        for _, _, name, text in files:
            write_file_with_mtime(tmp_path, name, text, 1000)
        source = create_folder_source(spark, str(tmp_path))
    audit_df = ingest_files(store, source).drop("source", "file_name")
    assert_same_rows(
        audit_df,
        [(n, *summary) for n, (_, *summary) in enumerate(MIXED_FILE_CASES, 1)],
        0,
    )

    def read_intake_table(name):
        return store.maintained(f"intake_{name}").read().drop("source", "file_name")

    assert_same_rows(
        read_intake_table("election"), [(2, 2, "Aby", "A", None, None, 1000.5)]
    )
    cost_rows = [(3, 2, 2020, "Sum", "1,5"), (3, 2, 2019, "Sum", "1 000")]
    cost_rows += [(5, 2, 2019, "0001 Aby", "7")]
    cost_rows += [(3, 3, 2020, "0001 Aby", "."), (3, 3, 2019, "0001 Aby", None)]
    assert_same_rows(read_intake_table("cost"), cost_rows)
    ledger_df = read_intake_table("ledger").select(
        "file_id", "file_line", "fiscal_year", "revenue"
    )
    assert_same_rows(ledger_df, [(4, 2, 2020, "0.10"), (4, 3, 2020, "0.20")])
    unknown = [
        (7, 1, "Municipality,x2019"),
        (7, 2, "0001 Aby,1"),
        (8, 2, LEDGER_HEADER),
    ]
    unknown += [(8, 3, " "), (9, 1, f'{LEDGER_HEADER}"')]
    quarantined = [
        (file_id, line, "unknown kind of file", text) for file_id, line, text in unknown
    ]
    quarantined += [
        (2, 4, "wrong number of fields", "H;2"),
        (3, 4, "broken quoting", '"a,b,c,d'),
    ]
    assert_same_rows(read_intake_table("quarantine"), quarantined)


def test_interrupted_ingestion_completes_before_loading_new_files(
    spark, tmp_path, monkeypatch, capsys
):
    inbox = tmp_path / "inbox"
    store = Store(spark)
    original_commit = MaintainedTable._commit

    def fail_on_audit_commit(self, *args):
        if self.path.endswith(intake.ACCOUNT):
            raise OSError("made-up failure")
        return original_commit(self, *args)

    write_file_with_mtime(inbox, "b.csv", "Municipality,2019\nFirst,1\nbad", 1000)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(MaintainedTable, "_commit", fail_on_audit_commit)
        ingest_files(store, create_folder_source(spark, str(inbox)))
    with pytest.raises(FileNotFoundError, match="stopped intake"):
        ingest_files(store, create_folder_source(spark, str(inbox), "another source"))

    write_file_with_mtime(inbox, "a.csv", "2019,Municipality\n2,Second", 2000)
    cli.main(["intake", str(inbox), store.root])
    assert (
        "|cost|      2|         2|         1|          3.0|" in capsys.readouterr().out
    )
    loaded_df = store.maintained("intake_cost").read().select("file_id", "label")
    assert_same_rows(loaded_df, [(1, "First"), (2, "Second")])
    assert store.maintained(intake.QUARANTINE).read().count() == 1


def test_read_skips_files_older_than_requested_files(spark, tmp_path):
    write_file_with_mtime(tmp_path, "old.csv.gz", "not a compressed file", 1000)
    write_file_with_mtime(tmp_path, "new.csv", "a\nb", 2000)
    source = create_folder_source(spark, str(tmp_path))
    files = source.read(source.listing.filter("file_name LIKE '%new.csv'"))
    assert_same_rows(files.lines.select("raw_text"), [("a",), ("b",)])


def test_empty_folder_returns_empty_audit_table(spark, tmp_path):
    assert (
        ingest_files(Store(spark), create_folder_source(spark, str(tmp_path))).collect()
        == []
    )
