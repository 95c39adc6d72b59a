import gzip
import os

import pytest

from hitcount.sources.log_files import read_log_files

#: Made-up log text: blank lines, other line ends and characters of several bytes.
TEXTS = {("web-01", "access.log-1"): "a\n\nb\r\n  é\x85x\n" * 40 + "no end", ("web-01", "access.log-2"): "",
         ("web 2+", "access.log-1"): "\n", ("web-03", "a%20b"): "one\ntwo\n"}


@pytest.mark.parametrize("split_bytes", ["37", "128MB"])
def test_lines_know_their_place(spark, tmp_path, split_bytes):
    expected = []
    for k, ((server, name), text) in enumerate(TEXTS.items()):
        os.makedirs(tmp_path / server, exist_ok=True)
        for packed in (False, True):
            own = f"{name}-p" if packed else name
            data = text.encode()
            (tmp_path / server / (own + ".gz" * packed)).write_bytes(gzip.compress(data) if packed else data)
            at = 0
            for number, line in enumerate(data.split(b"\n")[:None if data and not data.endswith(b"\n") else -1], 1):
                expected.append((server, own, number, at, line.decode()))
                at += len(line) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    found = read_log_files(spark, str(tmp_path)).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(expected)
