from pathlib import Path

from neurotab.plans.catalog import discover_analyses


def test_every_analysis_is_documented():
    guide = (Path(__file__).parents[2] / "docs" / "analyses.md").read_text()
    assert [name for name in discover_analyses() if f"| `{name}` |" not in guide] == []
