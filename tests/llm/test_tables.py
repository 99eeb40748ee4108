"""Where intermediate tables go."""

from __future__ import annotations

from pathlib import Path

from fareline.llm.tables import run_folder, stored


def test_all_tables_of_an_application_lie_in_one_folder(spark):
    for name in ("first", "second"):
        kept = stored(spark.range(3), name)
        assert kept.count() == 3
        assert all(file.startswith(f"file://{folder_path(spark)}/{name}-") for file in kept.inputFiles())
    assert run_folder(spark).endswith(f"corpus-{spark.sparkContext.applicationId}")


def folder_path(spark) -> Path:
    return Path(run_folder(spark).removeprefix("file:"))
