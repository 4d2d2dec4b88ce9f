"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF).

A labelled page marks its article with ``data-label="main"`` and any boilerplate inside it with
``data-label="other"``. An unlabelled page can still be used for training if it has an ``<article>``
or ``<main>``, in which case labels are inferred from the markup. Training data is augmented by
masking semantic tags and class names, so that the model generalizes to pages that have neither.
"""

from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ordertrail.llm.batches import map_column, to_python_strings
from ordertrail.llm.crf import Chain, ChainModel, fit_crf
from ordertrail.llm.html_blocks import Block, Element, Page, parse_page
from ordertrail.llm.rows import bounded_sample
from ordertrail.sources.scratch import ScratchFolder

MAX_TRAINING_PAGES = 200

# For training, a page is split into chains of at most this many blocks.
_CHAIN_BLOCKS = 48
_CHAINS = """chains array<struct<
    features: array<array<string>>, links: array<int>, labels: array<boolean>, weight: double>>"""

# Semantic tags for main content and for boilerplate, and tags that only format text.
_CONTENT_TAGS = frozenset({"article", "main"})
_CLUTTER_TAGS = frozenset(
    {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav"}
)
_SEMANTIC_TAGS = _CONTENT_TAGS | _CLUTTER_TAGS
_CONTENT_MARKS = _CONTENT_TAGS | {"content"}
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_TEXT_NESTING = 4


class _FeatureView(NamedTuple):
    """Whether features include semantic tags and hints, and the training weight of this view."""

    semantic: bool = True
    hints: bool = True
    weight: float = 1.0

    def marks(self, element: Element) -> frozenset[str]:
        tags = element.tags & _SEMANTIC_TAGS if self.semantic else frozenset()
        return tags | element.hints if self.hints else tags


_FEATURE_VIEWS = (
    _FeatureView(),
    _FeatureView(True, False, 0.3),
    _FeatureView(False, True, 0.3),
    _FeatureView(False, False, 0.3),
)


def train_extractor(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainModel:
    """Train the extractor on the bundled labelled pages and a sample of ``pages``.

    At most ``max_pages`` pages are sampled, and their chains are capped at ``max_pages`` times the
    number of feature views. The sample is weighted no higher than the bundled pages, so that one
    site's layout cannot dominate.
    """
    folder = files(__package__) / "labelled_pages"
    bundled_pages = [
        path.read_text(encoding="utf-8") for path in sorted(folder.iterdir(), key=str)
    ]
    chains = [chain for html in bundled_pages for chain in labelled_chains(html)]

    def build_chains(htmls: pa.Array) -> list:
        return [[list(labelled_chains(html)) for html in to_python_strings(htmls)]]

    with ScratchFolder(pages.sparkSession, "labelled-pages") as scratch:
        page_sample = bounded_sample(pages.select("page_id", "html"), max_pages)
        page_chains = map_column(page_sample, "html", build_chains, _CHAINS)
        staged = scratch.stage(page_chains.select("page_id", inline("chains")))
        chain_sample = bounded_sample(staged, max_pages * len(_FEATURE_VIEWS)).drop(
            "page_id"
        )
        sampled_chains = [Chain(**row) for row in chain_sample.toArrow().to_pylist()]
    sample_weight = min(1.0, len(chains) / max(len(sampled_chains), 1))
    chains += [
        chain._replace(weight=sample_weight * chain.weight) for chain in sampled_chains
    ]
    return fit_crf(chains, link_kinds=2)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (article blocks joined by blank lines).

    Pages are parsed in full regardless of length, depth or malformed markup. A null or empty
    page, or one without an article, yields empty text. Null and duplicate ids and URLs pass
    through, and other columns are ignored.
    """

    def extract_batch(htmls: pa.Array) -> list:
        return [[main_text(html, model) for html in to_python_strings(htmls)]]

    return map_column(
        pages.select("page_id", "url", "html"), "html", extract_batch, "text string"
    )


def main_text(html: str, model: ChainModel) -> str:
    page = parse_page(html)
    is_main = model.decode(*_extract_features(page, _FeatureView()))
    return "\n\n".join(
        block.text for block, selected in zip(page.blocks, is_main) if selected
    )


def labelled_chains(html: str) -> Iterator[Chain]:
    """Yield training chains for each feature view, if the page has labels or semantic markup."""
    page = parse_page(html)
    labels = block_labels(page)
    for view in _FEATURE_VIEWS:
        features, links = _extract_features(page, view)
        for start in range(0, len(labels), _CHAIN_BLOCKS):
            chunk = slice(start, start + _CHAIN_BLOCKS)
            yield Chain(features[chunk], links[chunk], labels[chunk], view.weight)


def block_labels(page: Page) -> list[bool]:
    """Derive a main-content label for each block from the markup, or return [] if there is none."""
    elements = [block.element for block in page.blocks]
    if any(element.label for element in elements):
        return [element.label == "main" for element in elements]
    block_markers = _block_markers(page, _find_headline(page), _FeatureView())
    for tag in ("article", "main"):
        if any(
            labels := [
                tag in markers and markers <= _CONTENT_MARKS
                for markers in block_markers
            ]
        ):
            return labels
    return []


def _block_markers(
    page: Page, headline_idx: int | None, view: _FeatureView
) -> list[frozenset[str]]:
    """Return each block's semantic tags and hints.

    Boilerplate markers shared by the headline and the longest block are dropped as layout wrappers.
    A headline inside an article's header is treated as part of that article.
    """
    block_markers = [view.marks(block.element) for block in page.blocks]
    if headline_idx is None:
        return block_markers
    longest_block = max(page.blocks, key=lambda block: len(block.text))
    wrapper_markers = (
        block_markers[headline_idx] & view.marks(longest_block.element) - _CONTENT_MARKS
    )
    if block_markers[headline_idx] & _CONTENT_MARKS:
        block_markers[headline_idx] &= _CONTENT_MARKS
    return [markers - wrapper_markers for markers in block_markers]


def _extract_features(
    page: Page, view: _FeatureView
) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and link type.

    The link type is 1 if the block has the same container and markers as the previous one, else 0.
    Blocks marked as boilerplate get only marker features; otherwise the text features of a long
    comment would outweigh them.
    """
    headline_idx = _find_headline(page)
    block_markers = _block_markers(page, headline_idx, view)
    containers = [_find_container(block.element) for block in page.blocks]
    text_lengths: Counter[Element] = Counter()
    for block, markers, container in zip(page.blocks, block_markers, containers):
        if markers <= _CONTENT_MARKS:
            text_lengths[container] += len(block.text) * max(1 - block.link_share, 0)
    largest = max(text_lengths, key=text_lengths.get, default=None)

    features = []
    for idx, (block, markers, container) in enumerate(
        zip(page.blocks, block_markers, containers)
    ):
        if boilerplate := markers - _CONTENT_MARKS:
            features.append(
                ["clutter", *(f"mark:{marker}" for marker in sorted(boilerplate))]
            )
            continue
        names = _block_features(block) + [
            f"mark:{marker}" for marker in sorted(markers)
        ]
        names.append(
            f"container:share={int(4 * text_lengths[container] / max(text_lengths[largest], 1))}"
        )
        if idx in largest.blocks:
            names.append("container:within fullest")
        if headline_idx is not None:
            names.append(f"headline:side={(idx > headline_idx) - (idx < headline_idx)}")
            if idx in containers[headline_idx].blocks:
                names.append(
                    f"headline:sibling={container is containers[headline_idx]}"
                )
        features.append(names)
    contexts = list(zip(containers, block_markers))
    return features, [
        int(curr == prev) for curr, prev in zip(contexts, [None, *contexts])
    ]


def _find_container(element: Element) -> Element:
    """Return a block's layout container, skipping text elements such as paragraphs and lists."""
    for _ in range(_TEXT_NESTING):
        if element.tag not in _TEXT_TAGS:
            break
        element = element.box
    return element


def _find_headline(page: Page) -> int | None:
    """Return the index of the longest heading found in the title, or else of the first ``<h1>``."""
    candidates = [
        (-len(block.text) * (block.text in page.title), idx)
        for idx, block in enumerate(page.blocks)
        if block.element.tag == "h1"
        or block.element.tag == "h2"
        and block.text in page.title
    ]
    return min(candidates)[1] if candidates else None


def _block_features(block: Block) -> list[str]:
    tag = block.element.tag
    ancestors = block.element.tags
    names = [
        "bias",
        f"tag:{'div' if tag in _SEMANTIC_TAGS else tag}",
        *(f"within:{ancestor}" for ancestor in sorted(ancestors & _TEXT_TAGS - {tag})),
        f"words:{min((block.text.count(' ') + 1).bit_length(), 7)}",
        f"links:{min(int(3 * block.link_share + 0.5), 2)}",
    ]
    if block.text[-1] in ".!?…。":
        names.append("text:sentence")
    if "©" in block.text:
        names.append("text:copyright")
    return names
