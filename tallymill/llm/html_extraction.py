"""Extract the main text of web pages using tag path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013): an article's blocks share a few
tag paths, which contain long, punctuated text.

1. Sum non-link text length and punctuation counts per path, and convert them to ratios.
2. Smooth both ratios over the path tree, so that headings, lists and tables inherit the scores
   of the surrounding paragraphs.
3. Combine the ratios into one score and select the blocks whose paths score close to the best.

Paths marked up as boilerplate (menus, ads, comments and so on) are excluded.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallymill.llm.frames import limit_arrow_batches, empty_if_null
from tallymill.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, TagPath, parse_blocks

DEFAULT_THRESHOLD = 0.4

# Sentence and clause terminators in Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?。，、！？،؟।]")
# Maximum ratio of link to non-link characters in paragraphs. The limit for other paths is 1.
_LINKS_IN_PROSE = 3
# Minimum characters needed to distinguish the start of an article from a site tagline.
_MIN_PROSE_CHARS = 140
# Multipliers for a ratio that propagates out of a layout element, lies outside the main region,
# or belongs to a series of small records, respectively.
_LAYOUT_DECAY = 0.25
_OUTSIDE_WEIGHT = 0.1
_RECORD_WEIGHT = 0.1


def extract_main_text(
    pages: DataFrame, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace the `html` column with the page's main `text` and its length, `n_chars`.

    Null pages and pages without content produce empty text. Each page is parsed in full and
    independently, so duplicate rows and nulls in other columns are preserved. Existing `text` and
    `n_chars` columns are overwritten. Empty input produces an empty result.
    """

    @arrow_udf("string")
    def main_texts(documents: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), threshold) for page in documents], pa.string()
        )

    limit_arrow_batches(pages.sparkSession)
    extracted = pages.withColumn("text", main_texts(empty_if_null("html"))).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return blocks scoring at least `threshold` times the best path, joined by blank lines."""
    paths, blocks = parse_blocks(page.removeprefix("\ufeff"))
    blocks = _filter_candidate_blocks(paths, blocks)
    if not blocks:
        return ""
    block_counts = Counter()
    lengths = Counter()
    punct_counts = Counter()
    for path, text, link_length in blocks:
        block_counts[path] += 1
        lengths[path] += len(text) - link_length
        punct_counts[path] += len(_PUNCTUATION.findall(text))
    region, outside_weight = _find_main_region(paths, block_counts, lengths)
    decays = _compute_decay_factors(paths, block_counts, region)
    record_paths = _find_record_paths(paths, block_counts)

    def compute_ratios(totals: Counter) -> dict[TagPath, float]:
        return {
            path: _compute_path_ratio(path, totals[path] + 1, count)
            * (1 if path in region else outside_weight)
            * (_RECORD_WEIGHT if path in record_paths else 1)
            for path, count in block_counts.items()
        }

    length_ratios = _smooth_ratios(
        decays, compute_ratios(lengths), region, record_paths
    )
    punct_ratios = _smooth_ratios(
        decays, compute_ratios(punct_counts), region, record_paths
    )
    scores = {
        path: sqrt(length_ratios[path] * punct_ratios[path]) for path in block_counts
    }
    min_score = threshold * max(scores.values())
    return "\n\n".join(
        block.text for block in blocks if scores[block.path] >= min_score
    )


def _compute_path_ratio(path: TagPath, total: int, num_blocks: int) -> float:
    """Normalize `total` to between the sum and the mean, favoring blocks that share a parent."""
    return total / sqrt(num_blocks * (path.parent or path).elements)


def _filter_candidate_blocks(paths: list[TagPath], blocks: list[Block]) -> list[Block]:
    """Drop blocks whose paths are boilerplate or have high link density."""
    lengths, link_lengths = Counter(), Counter()
    for path, text, link_length in blocks:
        lengths[path] += len(text) - link_length
        link_lengths[path] += link_length
    boilerplate = _find_boilerplate_paths(paths, lengths, link_lengths)
    text_paths = {
        path
        for path, length in lengths.items()
        if link_lengths[path] <= length * (_LINKS_IN_PROSE if path.tag == "p" else 1)
    }
    paragraph_parents = {path.parent for path in text_paths if path.tag == "p"}
    headings = {
        path
        for path in lengths
        if path.tag in HEADINGS and path.parent in paragraph_parents
    }
    candidate_paths = (text_paths | headings) - boilerplate
    return [block for block in blocks if block.path in candidate_paths]


def _find_boilerplate_paths(
    paths: list[TagPath], lengths: Counter, link_lengths: Counter
) -> set[TagPath]:
    """Return boilerplate-labelled paths and their descendants, except article header headings.

    A form, or a wrapper such as "sidebar-layout" around the title, is treated as the page container
    if it has the most text. A header counts as an article header if it is inside an article, or
    has no links and is a sibling of paragraphs.
    """
    landmarks = _sum_subtrees(
        paths, Counter(path for path in paths if path.tag in ("main", "h1"))
    )
    unlabelled_lengths = Counter(lengths)
    for path in reversed(paths[1:]):
        unlabelled_lengths[path.parent] += (
            0 if path.labels else unlabelled_lengths[path]
        )
    wrappers = [
        path
        for path in paths
        if path.labels and (landmarks[path] or path.tag == "form")
    ]
    container = max(
        [paths[0], *wrappers],
        key=lambda path: (landmarks[path] > 0, unlabelled_lengths[path]),
    )
    labelled = {path for path in paths if path.labels}
    while container and container.tag not in ("header", "nav", "footer"):
        labelled.discard(container)
        container = container.parent

    article_paths = _include_descendants(
        paths, {path for path in paths if path.tag in ("article", "main")}
    )
    paragraph_parents = {path.parent for path in lengths if path.tag == "p"} - {
        paths[0]
    }
    link_totals = _sum_subtrees(paths, link_lengths)
    paragraph_siblings = {
        path
        for path in labelled
        if path.parent in paragraph_parents and not link_totals[path]
    }
    headers = {
        path for path in article_paths | paragraph_siblings if path.labels == {"header"}
    } & labelled
    header_boilerplate = {
        path
        for path in _include_descendants(paths, headers)
        if path.tag not in HEADINGS
    }
    return _include_descendants(paths, labelled - headers) | header_boilerplate


def _find_main_region(
    paths: list[TagPath], block_counts: Counter, lengths: Counter
) -> tuple[set[TagPath], float]:
    """Return the paths in the main content region and the weight for paths outside it.

    The region is a title's nearest ancestor with enough prose, falling back to the longest article.
    An article with a title is treated as definitive, so outside paths get zero weight.
    A non-article region is extended to siblings with a comparable sequence of paragraphs.
    """
    prose_lengths = _sum_subtrees(
        paths, {path: n for path, n in lengths.items() if path.tag not in HEADINGS}
    )
    min_length = min(_MIN_PROSE_CHARS, prose_lengths[paths[0]] / 5)
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        has_prose = path.tag not in HEADINGS and prose_lengths[path] >= min_length
        is_container = containers[path.parent].tag != "article" and (
            path.tag == "article" or has_prose
        )
        containers[path] = path if is_container else containers[path.parent]

    title_containers = [
        containers[path]
        for path in lengths
        if path.tag == "h1" and containers[path].parent
    ]
    articles, mains = (
        [path for path in paths if path.tag == tag and prose_lengths[path]]
        for tag in ("article", "main")
    )
    region_root = max(
        title_containers or articles or mains or paths[:1],
        key=prose_lengths.__getitem__,
    )
    region = _include_descendants(paths, {region_root})
    if region_root.tag == "article":
        return region, 0.0 if title_containers else _OUTSIDE_WEIGHT
    ratios = {
        path: _compute_path_ratio(path, lengths[path], count)
        for path, count in block_counts.items()
    }
    max_ratio = max(ratios.get(path, 0) for path in region)
    content_siblings = {
        path.parent
        for path, ratio in ratios.items()
        if path.tag == "p" and path.parent.parent is region_root.parent
        if block_counts[path] > path.parent.elements and 2 * ratio >= max_ratio
    }
    return region | _include_descendants(paths, content_siblings), _OUTSIDE_WEIGHT


def _find_record_paths(paths: list[TagPath], block_counts: Counter) -> set[TagPath]:
    """Find paths in small, repeated multi-field records, such as comments with an author and body.

    Elements with headings are treated as sections, and table and list elements as regular content.
    """
    block_totals = _sum_subtrees(paths, block_counts)
    field_counts = _sum_subtrees(paths, dict.fromkeys(block_counts, 1))
    heading_counts = _sum_subtrees(
        paths, {path: 1 for path in block_counts if path.tag in HEADINGS}
    )
    groups = defaultdict(list)
    for path in paths:
        is_small = field_counts[path] > 1 and block_totals[path] <= 4 * path.elements
        if path.tag in ("div", "article") and is_small and not heading_counts[path]:
            groups[path.parent, field_counts[path]].append(path)
    record_groups = [
        group
        for group in groups.values()
        if sum(member.elements for member in group) > 2
    ]
    return _include_descendants(
        paths, {path for group in record_groups for path in group}
    )


def _compute_decay_factors(
    paths: list[TagPath], block_counts: Counter, region: set[TagPath]
) -> dict[TagPath, float]:
    """Return the fraction of each path's ratio that propagates to its parent.

    There is no decay for prose elements or within an article. In the main region, sections and
    repeated single-paragraph wrappers also propagate without decay.
    """
    article_paths = _include_descendants(
        paths, {path for path in region if path.tag == "article"}
    )
    block_totals = _sum_subtrees(paths, block_counts)
    wrapper_counts = Counter(path.parent for path in paths if block_totals[path] == 1)

    def propagates_fully(path: TagPath) -> bool:
        is_section_like = path.tag == "section" or (
            block_totals[path] == 1 and wrapper_counts[path.parent] > 2
        )
        return path.tag in PROSE_TAGS or path.parent in (
            region if is_section_like else article_paths
        )

    return {path: 1.0 if propagates_fully(path) else _LAYOUT_DECAY for path in paths}


def _smooth_ratios(
    decays: Mapping[TagPath, float],
    ratios: Mapping[TagPath, float],
    region: set[TagPath],
    record_paths: set[TagPath],
) -> dict[TagPath, float]:
    """Propagate maximum ratios up the path tree with decay, then back down to descendants.

    Records do not inherit from surrounding text. The region's title gets the region's best ratio.
    """
    smoothed = {path: ratios.get(path, 0.0) for path in decays}
    _, *non_root_paths = decays
    for path in reversed(non_root_paths):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * decays[path]
        )
    best_in_region = max(smoothed[path] for path in region)
    for path in non_root_paths:
        if path.tag == "h1" and path in region:
            smoothed[path] = best_in_region
        elif path not in record_paths or path.parent in record_paths:
            smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed


def _sum_subtrees(paths: list[TagPath], values: Mapping[TagPath, int]) -> Counter:
    """Sum `values` over each path and its descendants."""
    totals = Counter(values)
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _include_descendants(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return `roots` and all their descendants."""
    subtree_paths = set(roots)
    for path in paths if roots else ():
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths
