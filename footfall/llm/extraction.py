"""Main content extraction from HTML, using a conditional random field to label DOM leaf blocks."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.crf import ChainCrf, SequenceItem
from footfall.llm.html_blocks import CONTENT, Block, extract_leaf_blocks
from footfall.llm.page_layouts import generate_synthetic_pages
from footfall.llm.rows import hash_sample, sanitize_text
from footfall.llm.tasks import with_computed_columns

_SENTENCE_ENDS = ".!?…。"


def fit_extractor(
    pages_df: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 100_000,
    starters: int = 300,
    seed: int = 0,
) -> ChainCrf:
    """Train on a hash-based sample of up to `sample_size` pages of at most `max_page_bytes` each.

    If `pages_df` has a `main_blocks` column, it must list each page's main-content block texts in
    order; rows where it is null are skipped. Otherwise, labels are inferred for pages with semantic
    article markup. `starters` synthetic pages from `page_layouts` are added, and are the only
    training data if the input is empty.
    """
    if "main_blocks" in pages_df.columns:
        pages_df = pages_df.where(F.col("main_blocks").isNotNull())
    else:
        pages_df = pages_df.withColumn("main_blocks", F.lit(None).cast("array<string>"))
    eligible_df = pages_df.where(F.octet_length("html") <= max_page_bytes).select(
        "html", "main_blocks"
    )
    sample_hash = F.xxhash64("html", F.lit(seed))
    sample = hash_sample(
        eligible_df, sample_hash, sample_size, pages_df.count()
    ).collect()

    examples = []
    for html, main_blocks in [*sample, *generate_synthetic_pages(starters, seed)]:
        blocks = extract_leaf_blocks(html)
        if main_blocks is not None:
            examples.append(
                (_build_feature_sequence(blocks), _label_blocks(blocks, main_blocks))
            )
        elif any(labels := [block.roles == (CONTENT,) for block in blocks]):
            examples.append((_build_feature_sequence(blocks), labels))
    return ChainCrf.fit(examples)


def extract_main_text(pages_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a `text` column with the blocks of `html` labeled as main content, joined by spaces.

    Null or empty pages, and pages with no main content, yield an empty string. Every row is
    processed in full and independently, including duplicates. An existing `text` column is replaced
    and other columns are preserved.
    """

    def process_batch(html_batch: pa.Array) -> dict:
        texts = [extract_page_text(html, model) for html in html_batch.to_pylist()]
        return {"text": pa.array(texts, pa.string())}

    return with_computed_columns(
        pages_df, process_batch, [sanitize_text("html")], "text string"
    )


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Extract the main text from a single HTML page."""
    blocks = extract_leaf_blocks(html)
    return " ".join(
        block.text
        for block, is_main in zip(blocks, model.decode(_build_feature_sequence(blocks)))
        if is_main
    )


def _label_blocks(blocks: list[Block], main_blocks: list[str | None]) -> list[bool]:
    unmatched = [
        " ".join(text.split())
        for text in reversed(main_blocks)
        if text and text.strip()
    ]
    labels = []
    for block in blocks:
        labels.append(bool(unmatched) and block.text == unmatched[-1])
        if labels[-1]:
            unmatched.pop()
    return labels


def _build_feature_sequence(blocks: list[Block]) -> list[SequenceItem]:
    """Build CRF features for each block from its DOM ancestors and text.

    Text features are crossed with the markup zone, because a short line or a link is a different
    signal inside a marked-up article than on a page with no semantic markup.
    """
    blocks = _drop_page_wide_roles(blocks)
    non_link_chars: Counter[int] = Counter()
    for block in blocks:
        if block.roles[-1:] in ((), (CONTENT,)):
            non_link_chars[block.container] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max(non_link_chars.values(), default=0) or 1
    max_block_length = max((len(block.text) for block in blocks), default=1)
    default_zone = (
        "outside" if any(block.roles == (CONTENT,) for block in blocks) else "plain"
    )

    sequence, previous_group = [], None
    for text, link_density, tag, parent_tag, roles, container in blocks:
        if not roles:
            zone = default_zone
        elif roles[-1] == CONTENT:
            zone = "content" if len(roles) == 1 else "nested"
        else:
            zone = "chrome"
        features = [
            zone,
            *((zone, "role", role) for role in roles),
            (zone, "tag", tag),
            (zone, "parent", parent_tag),
            (zone, "words", min(text.count(" ").bit_length(), 6)),
            (zone, "links", round(3 * link_density)),
            (zone, "sentence", text[-1] in _SENTENCE_ENDS),
            (zone, "of the longest", int(4 * len(text) / max_block_length)),
            (zone, "last", len(sequence) + 1 == len(blocks)),
            (
                zone,
                "prose around",
                int(4 * non_link_chars[container] / max_non_link_chars),
            ),
        ]
        sequence.append(
            SequenceItem(features, tied=(container, roles) == previous_group)
        )
        previous_group = container, roles
    return sequence


def _drop_page_wide_roles(blocks: list[Block]) -> list[Block]:
    """Drop non-content roles inherited from a page-wide wrapper, such as a form."""
    role_paths = {block.roles for block in blocks}
    if len(role_paths) < 2 or not (
        shared_roles := set.intersection(*map(set, role_paths)) - {CONTENT}
    ):
        return blocks
    filtered_paths = {
        path: tuple(role for role in path if role not in shared_roles)
        for path in role_paths
    }
    return [block._replace(roles=filtered_paths[block.roles]) for block in blocks]
