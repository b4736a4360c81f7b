"""Building outlines for a batch of pages does not hold a second copy of the batch in memory."""

import tracemalloc

import pyarrow as pa
import pytest

from gleanery.functions.markup import build_outline
from gleanery.operators.extraction import _outlines


def test_batch_peak_memory_is_close_to_output_size():
    texts = [None, "", *(f"<p>{n} 📚 {'año ' * 500}</p>" for n in range(2000)), None]
    pages = pa.array(["<p>of another batch", *texts]).cast(pa.binary())[1:]
    _outlines(pages[:3])
    tracemalloc.start()
    try:
        outlines, (_, peak_bytes) = _outlines(pages), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.3 * outlines.nbytes
    assert outlines.to_pylist() == [text and build_outline(text) for text in texts]


@pytest.mark.parametrize(
    ("markup", "nodes"),
    [
        ("<script>{}</script>", "<!"),
        ("<!--{}-->", "<!"),
        ('<img src="data:,{}">', "<(img 1;<)img 1;"),
        ('<a href="data:,{}"></a>', "<(a 1;<@data:,{}<)a 1;"),
        ("<textarea>{}</textarea>", '<(textarea 1;<"{}<)textarea 1;'),
    ],
)
def test_long_markup_is_fully_parsed_and_not_retained(markup, nodes):
    tracemalloc.start()
    try:
        for n in range(200):
            content = f"{n}{'x' * 20_000}"
            assert build_outline(markup.format(content)) == f"{nodes.format(content)}<!"
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 500_000
