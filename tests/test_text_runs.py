"""Jobs that get nothing but the paths of text files and saved models."""

from __future__ import annotations

import numpy as np
import pytest

from searchkin.plans.aggregation import main, read_profile_output


def test_text_files_with_all_line_ends(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.txt").write_bytes("u1\tb\r\nu1\ta\t3\ru2\tx y\nu1\tb\n\tq\nno tab\n".encode())
    (tmp_path / "log" / "b.txt").write_bytes("u1\tä\nu3\t".encode())
    out = str(tmp_path / "out")
    assert main([str(tmp_path / "log"), out, "text"]) == 0
    assert [tuple(r) for r in read_profile_output(spark, f"{out}/profiles").collect()] == [("u1", ["a", "b", "ä"], 3)]
    reasons = [r.reason for r in spark.read.parquet(f"{out}/_quarantine").collect()]
    assert sorted(reasons) == ["empty_query", "empty_user", "no_tab", "query_with_space"]
    with pytest.raises(FileExistsError):
        main([str(tmp_path / "log"), out, "text"])
    with pytest.raises(SystemExit):
        main([out])
