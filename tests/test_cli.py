"""The command line lists every job and refuses unknown ones."""

import pytest

from crease.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    for name in ("int_match_context", "mart_var", "build_all_models", "feed_dedupe", "venue_phase_scoring"):
        assert name in listed
    assert "graph" not in listed


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
