"""Tests that well-formed tables, lists, headings and links bypass the malformed-HTML recovery rules."""

from gleanery.functions import markup


def test_only_table_tag_goes_through_recovery_rules(monkeypatch):
    handled_tags = []
    original_start = markup._OutlineBuilder.start

    def spy_start(builder, tag):
        handled_tags.append(tag.name)
        original_start(builder, tag)

    monkeypatch.setattr(markup._OutlineBuilder, "start", spy_start)
    cell_html = '<h2>T</h2><ul><li><a href="/x">x</a></li></ul>'
    assert markup.build_outline(f"<table><tr><td>{cell_html}</td></tr></table>") == (
        '<(table 1;<(tr 2;<(td 3;<(h2 4;<"T<)h2 4;<(ul 7;<(li 8;<(a 9;<@/x<"x<)a 9;<)li 8;<)ul 7;'
        "<)td 3;<)tr 2;<)table 1;<!"
    )
    assert handled_tags == ["table"]
