"""Save locations do not depend on where a job was started."""

from __future__ import annotations

import os

from shelfwise.session import qualified_path, run_folder


def test_uri_input_has_one_folder_from_any_working_directory(spark, tmp_path, monkeypatch):
    here = run_folder(spark, "job", "s3a://bucket/catalogue/")
    monkeypatch.chdir(tmp_path)
    assert run_folder(spark, "job", "s3a://bucket/catalogue") == here


def test_plain_path_is_made_absolute(spark, tmp_path):
    assert qualified_path(spark, str(tmp_path)) == f"file:{os.path.realpath(tmp_path)}"
