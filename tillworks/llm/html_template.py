"""Apply a host's template to a page: resolve token class nesting, assign slots, and extract the main content."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise, takewhile
from math import inf

from tillworks.llm.html_page import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    PROSE_TAGS,
    ROOT_TOKEN,
    SUSPECT,
    Block,
    Element,
    Page,
)

# Repeated text inside an article must appear on at least this many pages to count as boilerplate, not coincidence.
_MIN_BOILERPLATE_PAGES = 4
# Score multipliers for a container that is marked up as an article, and for one that starts with the headline.
_DECLARED_BONUS, _HEADLINE_BONUS = 20, 3
_TITLE_TAGS = frozenset("h1 h2 h3".split())


class Template:
    """A host template parsed from JSON: `classes` (ordered tokens, pages) and `slots` (slot, pages, characters, linked).

    A missing description yields an empty template.
    """

    def __init__(self, description: str | None) -> None:
        parsed = json.loads(description or "{}")
        self.classes = [entry["tokens"] for entry in parsed.get("classes", ())]
        self.class_of = {
            token: class_id
            for class_id, tokens in enumerate(self.classes)
            for token in tokens
        }
        self.pages_of = {
            token: entry["pages"]
            for entry in parsed.get("classes", ())
            for token in entry["tokens"]
        }
        self.rarity = [
            (self.pages_of[tokens[0]], _min_tag_token(tokens))
            for tokens in self.classes
        ]
        self.slots = {entry["slot"]: entry for entry in parsed.get("slots", ())}

    def nest(
        self, tokens: Sequence[int]
    ) -> tuple[list[int | None], set[int], dict[int, int]]:
        """Return each token's slot (None for template tokens), the improperly nested classes, and each slot's tag.

        A slot is the gap after a class token, scoped to the slot that contains that occurrence of the class.
        A class is improperly nested if a token of an enclosing class interrupts one of its occurrences.
        A slot's tag comes from its rarest enclosing class, so every page with the slot has that tag.
        """
        slots: list[int | None] = []
        slot, rarest_by_slot = 0, {0: (inf, ROOT_TOKEN)}
        # Stack of open classes, outermost first, each with its parent slot and remaining token count.
        open_classes: dict[int, tuple[int, int]] = {}
        # Remaining token counts of interrupted occurrences. These tokens must not start a new occurrence.
        interrupted: dict[int, int] = {}
        for token in tokens:
            class_id = self.class_of.get(token)
            slots.append(slot if class_id is None else None)
            if class_id is None:
                continue
            if interrupted.get(class_id):
                interrupted[class_id] -= 1
                continue
            while class_id in open_classes and next(reversed(open_classes)) != class_id:
                inner_class_id, (_, remaining) = open_classes.popitem()
                interrupted[inner_class_id] = remaining
            parent_slot, remaining = open_classes.pop(class_id, None) or (
                slot,
                len(self.classes[class_id]),
            )
            if remaining > 1:
                open_classes[class_id], slot = (parent_slot, remaining - 1), (
                    31 * parent_slot + token
                ) % (1 << 63)
                if slot not in rarest_by_slot:
                    rarest_by_slot[slot] = min(
                        rarest_by_slot[parent_slot], self.rarity[class_id]
                    )
            else:
                slot = parent_slot
        return (
            slots,
            set(interrupted),
            {slot: tag for slot, (_, tag) in rarest_by_slot.items()},
        )

    def valid_orders(self, tokens: Sequence[int]) -> list[list[int]]:
        """Return the token order of each class that is properly nested and consistently ordered on this page."""
        misnested = self.nest(tokens)[1]
        return [
            order
            for class_id, order in self._orders(tokens).items()
            if class_id not in misnested
        ]

    def parts(self, tokens: Sequence[int]) -> list[list[int]]:
        """Split classes made up of several complete elements, and return each element's tokens in page order."""
        split_classes = map(_split_top_level_elements, self._orders(tokens).values())
        return [
            element
            for elements in split_classes
            if len(elements) > 1
            for element in elements
        ]

    def main_text(self, page: Page) -> str:
        return "\n\n".join(block.text for block in _BlockScorer(page, self).article())

    def _orders(self, tokens: Sequence[int]) -> dict[int, list[int]]:
        by_class = defaultdict(list)
        for token in tokens:
            by_class[self.class_of.get(token)].append(token)
        orders = {}
        for class_id in by_class.keys() - {None}:
            order = list(dict.fromkeys(by_class[class_id]))
            if len(order) == len(self.classes[class_id]) and by_class[
                class_id
            ] == order * (len(by_class[class_id]) // len(order)):
                orders[class_id] = order
        return orders


def _min_tag_token(tokens: Sequence[int]) -> int:
    return min(token for token in tokens if token % 2 == 0)


def _split_top_level_elements(order: Sequence[int]) -> list[list[int]]:
    """Split a class into its top-level elements. Return [] if it has text outside them, as duplicated content does."""
    elements: list[list[int]] = []
    end_tag = None
    for token in order:
        if end_tag is None:
            if token % 4:
                return []
            elements.append([])
            end_tag = token + 2
        elements[-1].append(token)
        end_tag = None if token == end_tag else end_tag
    return elements


class _BlockScorer:
    """Scores a page's blocks by their text length and the host-level statistics of their slots."""

    def __init__(self, page: Page, template: Template) -> None:
        self.page, self.root = page, page.elements[0]
        slots = template.nest(page.tokens)[0]
        # Page frequency for text that is part of the template, and slot statistics for all other text.
        self.constant = {
            block: template.pages_of.get(page.tokens[block.at], 0)
            for block in page.blocks
        }
        self.slot = {
            block: template.slots.get(slots[block.at]) for block in page.blocks
        }
        self.constant |= dict.fromkeys(self._copied(template), 0)

        blocks_per_slot = Counter(slots[block.at] for block in page.blocks)
        self.weight: dict[Block, float] = {}
        self.link_surplus: Counter[int] = Counter()
        for block, slot in self.slot.items():
            text_weight = (len(block.text) - block.linked + 1) / max(
                self.constant[block], 1
            )
            slot_weight = (
                (slot["characters"] - slot["linked"])
                / slot["pages"]
                / blocks_per_slot[slot["slot"]]
                if slot
                else text_weight
            )
            self.weight[block] = (text_weight + slot_weight) / 2
            self.link_surplus[block.element.role] += 2 * block.linked - len(block.text)

        self.furniture: set[Element] = set()
        self.declared: dict[Element, Element | None] = {self.root: None}
        self.box = {self.root: self.root}
        self._classify_elements()

    def _copied(self, template: Template) -> list[Block]:
        """Return article blocks that form a template class only because duplicates of the article share a rare tag.

        Unlike a rare layout, such a class adds no slots: all page-specific text is in slots that mostly occur on pages
        without the class. Unlike boilerplate, it appears on a page with no page-specific title, and contains either
        the title or more text than any of those slots.
        """
        if not all(
            self.constant[block]
            for block in self.page.blocks
            if block.element.tag in _TITLE_TAGS
        ):
            return []
        min_slot_pages = min(
            (slot["pages"] for slot in self.slot.values() if slot), default=0
        )
        rare_class_blocks = defaultdict(list)
        slot_sizes = {}
        for block, slot in self.slot.items():
            if slot:
                avg_chars = (slot["characters"] - slot["linked"]) / slot["pages"]
                slot_sizes[slot["slot"]] = (
                    slot_sizes.get(slot["slot"], avg_chars / 2)
                    + (len(block.text) - block.linked) / 2
                )
            elif 0 < 2 * self.constant[block] < min_slot_pages:
                rare_class_blocks[template.class_of[self.page.tokens[block.at]]].append(
                    block
                )

        def is_article(blocks: list[Block]) -> bool:
            has_title = any(block.element.tag in _TITLE_TAGS for block in blocks)
            return has_title or sum(
                len(block.text) - block.linked for block in blocks
            ) > max(slot_sizes.values())

        return [
            block
            for blocks in filter(is_article, rare_class_blocks.values())
            for block in blocks
        ]

    def _classify_elements(self) -> None:
        """Flag boilerplate elements, and record each element's enclosing article and text container."""
        blocks = self.page.blocks
        cum_weights = [0, *accumulate(self.weight.values())]
        cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
        sibling_counts = Counter(
            (element.parent, element.role) for element in self.page.elements
        )
        main_and_ancestors = set()
        for element in reversed(self.page.elements):
            if element.tag == "main" or element in main_and_ancestors:
                main_and_ancestors.update((element, element.parent))
        for element in self.page.elements[1:]:
            parent = element.parent
            start = element.start
            stop = element.stop
            has_majority_weight = (
                cum_weights[stop] - cum_weights[start] > cum_weights[-1] / 2
            )
            wraps_content = (
                element in main_and_ancestors
                or has_majority_weight
                and cum_headlines[stop] > cum_headlines[start]
            )
            if (
                parent in self.furniture
                or element.kind == FURNITURE
                or element.kind == SUSPECT
                and not wraps_content
            ):
                self.furniture.add(element)
            self.declared[element] = self.declared[parent] or (
                element if element.kind == ARTICLE else None
            )
            is_repeated = sibling_counts[parent, element.role] > 1 and (
                element.tag == "section" or stop - start == 1
            )
            inherits_container = element.kind != ARTICLE and (
                element.tag in PROSE_TAGS or is_repeated
            )
            self.box[element] = self.box[parent] if inherits_container else element

    def article(self) -> list[Block]:
        candidates = [
            block for block in self.page.blocks if block.element not in self.furniture
        ]
        candidates = [block for block in candidates if not self._is_menu(block)]
        articles = {
            element
            for element in self.declared.values()
            if element and element not in self.furniture
        }
        if (
            not candidates
            or articles
            and all(element.start == element.stop for element in articles)
        ):
            return []
        headline = next(
            (
                block
                for block in candidates
                if block.element.tag == "h1" and not self.constant[block]
            ),
            None,
        )
        container = self._heaviest_box(candidates, headline)

        eligible = set(candidates)
        if article := self.declared[container]:
            region = self.page.blocks[article.start : article.stop]
            # Keep the headline even if it is inside the article's own header.
            if headline not in region:
                leading_blocks = takewhile(lambda block: block not in eligible, region)
                eligible.update(
                    [block for block in leading_blocks if block.element.tag == "h1"][:1]
                )
        else:
            region = self._around(container, headline)
        return self._without_notices([block for block in region if block in eligible])

    def _heaviest_box(self, candidates: list[Block], headline: Block | None) -> Element:
        scores: Counter[Element] = Counter()
        for block in candidates:
            bonus = _DECLARED_BONUS if self.declared[block.element] else 1
            scores[self.box[block.element]] += bonus * self.weight[block]
        if headline:
            leading_blocks = candidates[candidates.index(headline) :][:2]
            for container in {self.box[block.element] for block in leading_blocks}:
                scores[container] *= _HEADLINE_BONUS
        return max(scores, key=scores.__getitem__)

    def _around(self, container: Element, headline: Block | None) -> list[Block]:
        """Return the blocks spanning a container and its same-role siblings, extended back to a nearby headline."""
        siblings = [container]
        if container.named:
            siblings = [
                other
                for other in self.page.elements
                if other.parent is container.parent and other.role == container.role
            ]
        start = siblings[0].start
        if headline and container.parent:
            min_start = (
                start - 1 if container.parent is self.root else container.parent.start
            )
            headline_index = self.page.blocks.index(headline)
            start = headline_index if min_start <= headline_index < start else start
        return self.page.blocks[start : siblings[-1].stop]

    def _is_menu(self, block: Block) -> bool:
        """Return whether both the block and its slot (or its role, if it has no slot) are mostly link text."""
        element, slot = block.element, self.slot[block]
        is_prose = (
            element.tag == "h1"
            or self.declared[element]
            and (element.tag == "p" or element.tag in HEADING_TAGS)
        )
        if is_prose or 2 * block.linked <= len(block.text):
            return False
        return (
            2 * slot["linked"] > slot["characters"]
            if slot
            else self.link_surplus[element.role] > 0
        )

    def _without_notices(self, blocks: list[Block]) -> list[Block]:
        """Drop template boilerplate unless it dominates the article, which means the host duplicates the article itself."""
        boilerplate = {
            block for block in blocks if self.constant[block] >= _MIN_BOILERPLATE_PAGES
        }
        retained = set(blocks) - boilerplate
        # Keep a section heading directly above retained text in the same container, however many articles share it.
        for next_block, block in pairwise(reversed(self.page.blocks)):
            is_section_heading = (
                block.element.tag in HEADING_TAGS
                and self.box[block.element] is self.box[next_block.element]
            )
            if (
                block in boilerplate
                and next_block in retained
                and is_section_heading
                and block is not blocks[0]
            ):
                retained.add(block)
        content_blocks = [block for block in blocks if block in retained]
        boilerplate_chars = sum(len(block.text) for block in boilerplate - retained)
        return (
            content_blocks
            if boilerplate_chars < sum(self.weight[block] for block in content_blocks)
            else blocks
        )
