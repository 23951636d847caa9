"""Page template inference from equivalence classes (Arasu and Garcia-Molina, SIGMOD 2003).

Tokens generated by a template co-occur with the same frequency on each page, so tokens with the same occurrence
vector form an equivalence class. Valid classes nest to form the template tree, whose variable regions are its
slots. The article is the slot that contains most of the variable text.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, fields, replace
from operator import itemgetter

from rankshelf.llm.markup import (
    FURNITURE,
    LAYOUT,
    PLAIN,
    ROOT_PATH,
    SUBHEADING_TAGS,
    Page,
    Slot,
)

ARTICLE_TAGS = ("article", "main", "h1")
# Minimum share of its parent's text for a slot to contain the article. It is lower for slots with article markup.
DOMINANT_SHARE, MARKED_SHARE = 0.6, 0.1
# Weight of text in a repeated layout element, such as a list of comments or teasers.
REPEATED_WEIGHT = 0.2
# A slot is boilerplate if less than this share of its text is variable prose.
MIN_OWN_TEXT_RATIO = 0.2


@dataclass(frozen=True)
class Template:
    """The `main` slot, `boilerplate` slots, slots outside the main branch (`beside`) and `fixed` text tokens."""

    main: int | None = None
    boilerplate: Collection[int] = ()
    beside: Collection[int] = ()
    fixed: Collection[int] = ()


def find_candidate_layouts(page: Page) -> dict[int, int]:
    """Map each slot with text to the layout ID the page would have if its article started there.

    The ID depends only on the paths of the headline and the article start, so optional sections do not change it.
    """
    headline = _find_headline(page)
    return {
        block.path: (3 * headline + block.path) % (1 << 63) for block in page.blocks
    }


def guess_article_start(page: Page) -> int | None:
    """Estimate the slot of the article's first paragraph from this page alone."""
    slots = page.slots
    paths = [block.path for block in page.blocks]
    headline = _find_headline(page)
    excluded = {
        path
        for path, slot in slots.items()
        if slot.kind == FURNITURE or _is_boilerplate(slot, slot.prose)
    }
    article = _collect_subtree(slots, find_main_slot(slots), excluded)
    after_headline = paths[paths.index(headline) + 1 :] if headline in paths else paths
    candidates = [path for path in after_headline if path in article]
    return min(
        candidates,
        key=lambda path: (slots[path].tag != "p", slots[path].kind),
        default=None,
    )


def infer_template(tokens: Iterable[Mapping]) -> Template:
    """Infer a layout's template from its frequent tokens, each with a digest of its occurrence `vector`.

    A token is either an element, with the fields of a `Slot`, or a text (without a `tag`) in the slot `parent`.
    """
    classes = defaultdict(list)
    for token in tokens:
        classes[token["vector"]].append(token)
    slots, fixed_tokens = _build_slot_tree(classes.values())
    if ROOT_PATH not in slots:
        return Template()

    variable_slots = {path: replace(slot) for path, slot in slots.items()}
    for token in fixed_tokens:
        _subtract_prose(variable_slots, token["parent"], token["prose"])
    for section in _find_optional_sections(slots, fixed_tokens):
        _subtract_prose(variable_slots, section, variable_slots[section].prose)
    main = find_main_slot(variable_slots)
    # Duplicate pages make their article look like part of the template.
    if (
        variable_slots[main].prose
        < MIN_OWN_TEXT_RATIO * slots[find_main_slot(slots)].prose
    ):
        return Template()

    boilerplate = [
        path
        for path, slot in slots.items()
        if _is_boilerplate(slot, variable_slots[path].prose)
    ]
    main_branch = {*_iter_ancestors(slots, main), *_collect_subtree(slots, main)}
    return Template(
        main,
        boilerplate,
        sorted(set(slots) - main_branch),
        [token["token"] for token in fixed_tokens],
    )


def extract_article(page: Page, template: Template) -> str:
    """Extract the text of the template's main slot. If the page lacks that slot, infer one from the page itself."""
    slots = page.slots
    fixed_tokens = set(template.fixed)
    peripheral = set()
    main = template.main
    boilerplate = set(template.boilerplate)
    if main not in slots:
        main = find_main_slot(slots)
        peripheral = set(template.beside)
        boilerplate |= {
            path for path, slot in slots.items() if _is_boilerplate(slot, slot.prose)
        }
    page_chrome = {path for path, slot in slots.items() if slot.kind == FURNITURE}
    article = (
        _collect_subtree(slots, main, page_chrome | boilerplate | peripheral)
        if main not in peripheral
        else ()
    )

    lines, headline, has_headline = [], [], False
    for block in page.blocks:
        is_headline = slots[block.path].tag == "h1"
        if block.path in article:
            lines.append(block.text)
            has_headline |= is_headline
        elif (
            is_headline
            and not lines
            and slots[block.path].prose
            and block.token not in fixed_tokens
        ):
            ancestors = set(_iter_ancestors(slots, block.path)) - {ROOT_PATH}
            headline = (
                [block.text]
                if main in ancestors or page_chrome.isdisjoint(ancestors)
                else headline
            )
    return "\n".join(lines if has_headline else headline + lines)


def find_main_slot(slots: Mapping[int, Slot]) -> int:
    """Find the main slot by descending from the root while a single non-repeating child contains the article."""
    children = defaultdict(list)
    weight = {path: float(slot.prose) for path, slot in slots.items()}
    marked = set()
    for path, slot in reversed(slots.items()):
        if slot.prose and slot.kind != FURNITURE and slot.tag in ARTICLE_TAGS:
            marked.add(path)
        # Some pages put all content, including the headline, in a form or in a wrapper named like a sidebar.
        is_wrapper = (
            slot.tag in ("div", "form")
            and path in marked
            and slot.prose > slots[slot.parent].prose
        )
        if path == ROOT_PATH or (
            slot.kind == FURNITURE
            and not (is_wrapper and _contains_headline(slots, children, path))
        ):
            continue
        is_repeated = (
            slot.kind == LAYOUT
            and slot.occurrences > 1.5 * slot.pages
            and slot.tag not in ("tr", "td")
        )
        already_counted = 0 if slot.kind == FURNITURE else slot.prose
        weight[slot.parent] += (
            weight[path] * (REPEATED_WEIGHT if is_repeated else 1) - already_counted
        )
        if not is_repeated:
            children[slot.parent].append(path)
            marked.update([slot.parent] if path in marked else [])

    path = ROOT_PATH
    while slots[path].tag != "article":
        prose_tags = {
            slots[child].tag for child in children[path] if slots[child].prose
        }
        if "h1" in prose_tags and (path != ROOT_PATH or "p" in prose_tags):
            break
        layout = [
            child
            for child in children[path]
            if slots[child].kind >= LAYOUT and weight[child] > 0
        ]
        eligible = [
            c
            for c in layout
            if weight[c]
            >= (MARKED_SHARE if c in marked else DOMINANT_SHARE) * weight[path]
        ]
        # A block that contains only the headline is near the article but is not the article itself.
        eligible = [
            child for child in eligible if not _is_only_headline(slots, children, child)
        ]
        if not eligible:
            break
        path = max(eligible, key=lambda child: (child in marked, weight[child], child))
    return path


def _find_headline(page: Page) -> int:
    """Return the slot of the first `h1` outside the page chrome, or the root if there is none."""
    for path, slot in page.slots.items():
        if slot.tag == "h1" and all(
            page.slots[ancestor].kind != FURNITURE
            for ancestor in _iter_ancestors(page.slots, path)
        ):
            return path
    return ROOT_PATH


def _build_slot_tree(
    classes: Iterable[list[Mapping]],
) -> tuple[dict[int, Slot], list[Mapping]]:
    """Return the slots (parents first) and the fixed text tokens of the valid equivalence classes.

    A class is valid if it contains markup, and only its tokens nested in elements of valid classes are kept. A
    passage quoted by many articles forms a text-only class, so it does not become part of the template.
    """
    children = defaultdict(list)
    for tokens in classes:
        if any(token["tag"] for token in tokens):
            for token in tokens:
                children[
                    None if token["token"] == ROOT_PATH else token["parent"]
                ].append(token)
    tree_tokens = list(children[None])
    for parent in tree_tokens:
        tree_tokens += sorted(children[parent["token"]], key=itemgetter("token"))
    get_slot_fields = itemgetter(*[field.name for field in fields(Slot)])
    slots = {
        token["token"]: Slot(*get_slot_fields(token))
        for token in tree_tokens
        if token["tag"]
    }
    return slots, [token for token in tree_tokens if not token["tag"]]


def _find_optional_sections(
    slots: Mapping[int, Slot], fixed_tokens: Iterable[Mapping]
) -> Iterable[int]:
    """Yield sections that appear on only some pages, always under the same heading, such as reader comments."""
    marked = {
        ancestor
        for path, slot in slots.items()
        if slot.tag in ARTICLE_TAGS
        for ancestor in _iter_ancestors(slots, path)
    }
    for token in fixed_tokens:
        heading = slots[token["parent"]]
        section = slots[heading.parent]
        is_optional = (
            section.parent != ROOT_PATH
            and token["pages"]
            == section.occurrences
            < 0.95 * slots[section.parent].pages
        )
        if (
            heading.tag in SUBHEADING_TAGS
            and is_optional
            and heading.parent not in marked
        ):
            yield heading.parent


def _subtract_prose(slots: Mapping[int, Slot], path: int, prose_length: int) -> None:
    """Subtract non-article text from a slot and its ancestors in place, stopping after the first page chrome slot."""
    for ancestor in _iter_ancestors(slots, path):
        slots[ancestor].prose = max(slots[ancestor].prose - prose_length, 0)
        if slots[ancestor].kind == FURNITURE:
            break


def _is_boilerplate(slot: Slot, variable_prose: int) -> bool:
    """Return whether a container element is mostly links and fixed text. Plain body text is never boilerplate."""
    is_container = slot.kind != PLAIN and slot.tag not in ("h1", "tr", "td", "th")
    return is_container and variable_prose < MIN_OWN_TEXT_RATIO * (
        slot.prose + slot.linked
    )


def _contains_headline(
    slots: Mapping[int, Slot], children: Mapping[int, list[int]], path: int
) -> bool:
    subtree = [path]
    for path in subtree:
        subtree += children[path]
    return any(slots[path].tag in ("h1", "main") for path in subtree)


def _is_only_headline(
    slots: Mapping[int, Slot], children: Mapping[int, list[int]], path: int
) -> bool:
    headline_length = sum(
        slots[child].prose for child in children[path] if slots[child].tag == "h1"
    )
    return (
        slots[path].tag not in ("article", "main")
        and headline_length > DOMINANT_SHARE * slots[path].prose
    )


def _iter_ancestors(slots: Mapping[int, Slot], path: int) -> Iterable[int]:
    while path != ROOT_PATH:
        yield path
        path = slots[path].parent
    yield ROOT_PATH


def _collect_subtree(
    slots: Mapping[int, Slot], root: int, excluded: Collection[int] = ()
) -> set[int]:
    subtree = {root}
    for path, slot in slots.items():
        if slot.parent in subtree and path not in excluded:
            subtree.add(path)
    return subtree
