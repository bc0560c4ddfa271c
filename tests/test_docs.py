"""Tests that every query and command is documented."""

from pathlib import Path

from ratingflow.commands import COMMANDS, get_available_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    query_docs = (ROOT / "docs/queries.md").read_text()
    assert [
        name for name in get_available_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_every_command_is_documented_in_readme():
    readme = (ROOT / "README.md").read_text()
    assert [
        command
        for command in COMMANDS
        if command.__name__.replace("_", "-") not in readme
    ] == []
