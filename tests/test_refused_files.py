"""Files that aren't the report are set aside, and the stream goes on. All content is made up."""

import os

from bazaar.plans import jobs
from bazaar.schema import RAW_HEADERS, REPORT_COLUMNS
from bazaar.streaming import ingest as ingest_module
from bazaar.streaming.ingest import file_log

HEADER = ",".join(RAW_HEADERS)
ROW = "1,O-1" + "," * 20
FILES = {
    "good.csv": f'{HEADER}\n{ROW}\n\n2,"O ""2"", x\ny", ' + "," * 19 + '""\n',
    "reordered.csv": "﻿" + ",".join(reversed(RAW_HEADERS)).upper() + "\n" + "," * 20 + "O-3,007\n",
    "header_only.csv": HEADER,
    "empty.csv": "",
    "blank.csv": "\n\n",
    "renamed.csv": HEADER.replace("Amount", "Net Value") + "\n" + ROW,
    "repeated.csv": HEADER.replace("currency", "amount") + "\n" + ROW,
    "extra.csv": HEADER + ",Discount\n" + ROW + ",5\n",
    "broken.csv": f"{HEADER}\n{ROW}\n3,O-4,04-0",
}
EXPECTED = {
    "good.csv": (2, None, [], []),
    "reordered.csv": (1, None, [], []),
    "header_only.csv": (0, None, [], []),
    "empty.csv": (0, "empty", REPORT_COLUMNS, []),
    "renamed.csv": (0, "names", ["amount"], ["net_value"]),
    "repeated.csv": (0, "names", ["currency"], ["amount"]),
    "extra.csv": (0, "names", [], ["discount"]),
    "broken.csv": (0, "cells", [], []),
    "blank.csv": (0, "names", REPORT_COLUMNS, []),
}


def land(folder, files, at=1_700_000_000):
    os.makedirs(folder, exist_ok=True)
    for i, (name, text) in enumerate(files.items()):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
        os.utime(f"{folder}/{name}", (at + i, at + i))


def ingest(spark, layout):
    return jobs.bronze_ingest(spark, f"{layout.root}/landing/*/*", layout, refused_path=layout.refused, index_type="string", max_files_per_trigger=4)


def test_the_landing_zone_is_searched_for_empty_files_once_a_run(spark, scratch, monkeypatch):
    searches = []

    def counted(*args, find=ingest_module.empty_files):
        searches.append(args)
        return find(*args)

    monkeypatch.setattr(ingest_module, "empty_files", counted)
    layout = jobs.Layout(scratch)
    land(f"{scratch}/landing/1", FILES)
    report = jobs.bronze_ingest(spark, f"{scratch}/landing/1", layout, refused_path=layout.refused, index_type="string", max_files_per_trigger=3)
    assert len(report.batches) == 3 and len(searches) == 1
    assert file_log(spark, layout.bronze_checkpoint).report().count() == len(FILES)
