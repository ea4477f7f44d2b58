"""The command-line runner lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from songline.__main__ import available_jobs, main


def test_list_shows_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = available_jobs()
    assert len(names) >= 60 and "clean_lyrics" in names and "_raw" not in names
    assert all(name in out for name in names)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
