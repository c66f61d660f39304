"""Prune boilerplate subtrees from a page, using per-element scores from its site style tree.

Entropy cannot detect boilerplate that varies across pages, such as user comments, or any boilerplate on
a single-page site. An element therefore also gets zero importance if its markup identifies it as
boilerplate or it is a link list, and only the subtree containing the article is kept. Inside the article,
ambiguous names that could also refer to a topic are ignored and the style tree scores are used instead.
"""

from collections import Counter
from collections.abc import Sequence

from starcast.llm.dom import FLOW_TAGS, Page, Role

# Fraction of a subtree's importance that comes from its contents; the rest comes from its presentation score.
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.7
# Minimum weight, as a fraction of the highest container weight, for a container to be considered significant.
MIN_WEIGHT_SHARE = 0.25
# These tags are kept with their container, even if they repeat across pages or have a high link density.
PROSE_TAGS = FLOW_TAGS - {"ul", "ol", "dl", "table"}
# Tables are kept or dropped as a unit, even though their headers repeat on every page.
TABLE_PART_TAGS = frozenset("caption thead tbody tfoot tr th td".split())


def prune_to_main_text(
    page: Page, scores: Sequence[tuple[float, float]], threshold: float
) -> str:
    """Return the text left after pruning, given each element's presentation and content importance."""
    own_chars = [0] * len(page.tags)
    for owner, text in zip(page.owners, page.texts, strict=True):
        own_chars[owner] += len(text)
    is_boilerplate = _propagate_flags(page, _flag_boilerplate(page, own_chars))
    own_chars = [
        0 if excluded else chars
        for chars, excluded in zip(own_chars, is_boilerplate, strict=True)
    ]
    importance = _composite_importance(page, scores, own_chars)

    # Clamp the score so that a marked-up article is still found when it is identical on every page of the site.
    weights = [
        chars * max(content, 1e-3)
        for chars, (_, content) in zip(own_chars, scores, strict=True)
    ]
    roots = _find_article_roots(page, weights)
    cutoff = threshold * min(
        importance[root] if page.roles[root] in (Role.ARTICLE, Role.MAIN) else 1
        for root in roots
    )

    # A subtree counts as noise only if none of its elements is important.
    subtree_max = list(importance)
    for element in range(len(subtree_max) - 1, 0, -1):
        subtree_max[page.parents[element]] = max(
            subtree_max[page.parents[element]], subtree_max[element]
        )
    is_kept: list[bool] = []
    for element, (parent, tag, style) in enumerate(
        zip(page.parents, page.tags, page.styles, strict=True)
    ):
        parent_kept = element > 0 and is_kept[parent]
        is_prose = (
            parent_kept
            and parent > 0
            and (tag in TABLE_PART_TAGS or (tag in PROSE_TAGS and not style))
        )
        is_important = not is_boilerplate[element] and (
            subtree_max[element] >= cutoff or is_prose
        )
        # Drop nested articles, which are comments or teasers.
        is_kept.append(
            is_important
            and (
                element in roots
                or (parent_kept and page.roles[element] != Role.ARTICLE)
            )
        )
    return "\n\n".join(
        text
        for owner, text in zip(page.owners, page.texts, strict=True)
        if is_kept[owner]
    )


def _composite_importance(
    page: Page, scores: Sequence[tuple[float, float]], own_chars: list[int]
) -> list[float]:
    """Combine, bottom-up, each element's presentation score with the length-weighted score of its text and children."""
    subtree_chars = _sum_subtrees(page, own_chars)
    weighted_sums = [
        length * content for length, (_, content) in zip(own_chars, scores, strict=True)
    ]
    importance = [0.0] * len(subtree_chars)
    for element in range(len(subtree_chars) - 1, -1, -1):
        importance[element] = weighted_sums[element] / max(subtree_chars[element], 1)
        if subtree_chars[element] > own_chars[element]:
            importance[element] = (
                ATTENUATION * importance[element]
                + (1 - ATTENUATION) * scores[element][0]
            )
        weighted_sums[page.parents[element]] += (
            subtree_chars[element] * importance[element]
        )
    return importance


def _flag_boilerplate(page: Page, own_chars: list[int]) -> list[bool]:
    """Flag boilerplate elements by markup and by link density, excluding already flagged descendants from the latter."""
    in_article, in_main = (
        _propagate_flags(page, [role == target for role in page.roles])
        for target in (Role.ARTICLE, Role.MAIN)
    )
    first_article = page.tags.index("article") if "article" in page.tags else None
    landmarks = _sum_subtrees(
        page,
        [
            tag in ("main", "h1") or i == first_article
            for i, tag in enumerate(page.tags)
        ],
    )
    subtree_chars = _sum_subtrees(page, own_chars)
    chars, links, link_chars = retained_counts = (
        list(own_chars),
        list(page.links),
        list(page.link_chars),
    )

    is_boilerplate = [False] * len(chars)
    for element in range(len(chars) - 1, 0, -1):
        role = page.roles[element]
        # A form or a "sidebar-layout" element may be a wrapper around the whole page.
        is_wrapper = (
            landmarks[element] > 0 and 2 * subtree_chars[element] > subtree_chars[0]
        )
        is_link_list = (
            links[element] > 1
            and link_chars[element] > MAX_LINK_DENSITY * chars[element]
        )
        may_be_prose = (
            in_article[element]
            or page.tags[element] in FLOW_TAGS
            or page.tags[element] == "section"
        )
        has_boilerplate_name = role >= Role.NAMED_FURNITURE or (
            role == Role.SUSPECT and not may_be_prose
        )
        is_boilerplate[element] = (
            role == Role.FURNITURE
            or (has_boilerplate_name and not is_wrapper)
            or (
                role == Role.HEADER and not in_article[element] and not in_main[element]
            )
            or (
                is_link_list
                and not landmarks[element]
                and page.tags[element] not in PROSE_TAGS
            )
        )
        if not is_boilerplate[element]:
            for totals in retained_counts:
                totals[page.parents[element]] += totals[element]
    return is_boilerplate


def _find_article_roots(page: Page, weights: list[float]) -> set[int]:
    """Return the roots of the subtrees that contain the article, given the weight of each element's own text.

    In order of preference: an ``article`` element, the paragraphs under the page's headline, a
    ``main`` element, and finally the container whose own paragraphs have the highest total weight.
    """
    container_of = _find_containers(page)
    totals = Counter()
    paragraph_counts = Counter(
        container_of[owner] for owner in page.owners if weights[owner]
    )
    for element, weight in enumerate(weights):
        totals[container_of[element]] += weight
    best = max(totals, key=totals.get)
    headlines = [
        element
        for element, tag in enumerate(page.tags)
        if tag == "h1" and weights[element]
    ]
    h1_container = max(
        (container_of[headline] for headline in headlines), key=totals.get, default=0
    )
    has_body = h1_container == best or (
        paragraph_counts[h1_container] > 2
        and totals[h1_container] >= MIN_WEIGHT_SHARE * totals[best]
    )

    article, article_weight = _find_max_weight_element(page, weights, Role.ARTICLE)
    main, _ = _find_max_weight_element(page, weights, Role.MAIN)
    if article and not (
        h1_container and has_body and totals[h1_container] > 2 * article_weight
    ):
        return {
            article,
            *(
                node
                for node in headlines
                if page.parents[node] == page.parents[article]
            ),
        }
    if h1_container and has_body:
        return {
            h1_container,
            *(
                node
                for node in _find_same_path_elements(page, h1_container)
                if page.styles[node] or page.tags[node] == "section"
            ),
        }
    if main:
        return {main}
    is_named = page.styles[best] or page.tags[best] == "section"
    roots = {
        node
        for node in _find_same_path_elements(page, best)
        if is_named or totals[node] >= MIN_WEIGHT_SHARE * totals[best]
    }
    headline = max((node for node in headlines if node < best), default=best)
    return roots | {container_of[headline] or headline}


def _find_containers(page: Page) -> list[int]:
    """Map each element to the nearest layout container (itself or an ancestor) that holds its text as a paragraph."""
    block_counts = Counter(page.owners)
    has_children = set(page.parents)
    container_of = [0]
    for element, (parent, tag) in enumerate(
        zip(page.parents[1:], page.tags[1:], strict=True), 1
    ):
        is_container = tag not in FLOW_TAGS and (
            element in has_children or block_counts[element] > 1
        )
        container_of.append(element if is_container else container_of[parent])
    return container_of


def _find_max_weight_element(
    page: Page, weights: list[float], role: Role
) -> tuple[int, float]:
    """Return the highest-weight element with ``role`` and its weight, or zeros if there is none.

    Each element's weight counts only toward the innermost enclosing element with that role.
    """
    innermost = [0] * len(weights)
    totals = Counter({0: 0.0})
    for element in range(1, len(weights)):
        innermost[element] = (
            element if page.roles[element] == role else innermost[page.parents[element]]
        )
        if innermost[element]:
            totals[innermost[element]] += weights[element]
    return totals.most_common(1)[0]


def _find_same_path_elements(page: Page, target: int) -> list[int]:
    """Return the elements with the same tag and class path as ``target``, such as the sections of an article."""
    path_ids, id_by_key = [0], {}
    for parent, tag, style in zip(
        page.parents[1:], page.tags[1:], page.styles[1:], strict=True
    ):
        classes = style.partition("#")[0]
        key = path_ids[parent], tag, classes if classes or tag == "section" else style
        path_ids.append(id_by_key.setdefault(key, len(path_ids)))
    return [
        element
        for element, path_id in enumerate(path_ids)
        if path_id == path_ids[target]
    ]


def _sum_subtrees(page: Page, values: Sequence[float]) -> list[float]:
    totals = list(values)
    for element in range(len(totals) - 1, 0, -1):
        totals[page.parents[element]] += totals[element]
    return totals


def _propagate_flags(page: Page, flags: Sequence[bool]) -> list[bool]:
    inherited = list(flags)
    for element in range(1, len(inherited)):
        inherited[element] |= inherited[page.parents[element]]
    return inherited
