"""Definitions shared by all jobs: column roles and the moderation policy."""

from __future__ import annotations

from dataclasses import dataclass

PARTITION_DATE = "partition_date"
TEXT_LENGTH = "text_length"
UPLOAD_DATE = "upload_date"
UPLOADED_AT = "uploaded_at"
DISCARD_REASON = "discard_reason"
SOURCE_FILE = "source_file"
SOURCE_FILE_TYPE = "struct<uri: string, size: long, modified: timestamp>"

MAX_AGE_YEARS = 3


@dataclass(frozen=True)
class ColumnRoles:
    """Maps logical roles to a feed's column names, so that the same job can process any feed.

    ``key`` identifies a review and is compared with null-safe equality. ``time`` is the publication
    time, which also orders the versions of a key. ``entity`` identifies what is being reviewed.
    """

    key: tuple[str, ...] = ("restaurant_id", "review_id")
    entity: str = "restaurant_id"
    text: str = "text"
    rating: str = "rating"
    time: str = "published_at"

    @property
    def columns(self) -> list[str]:
        """The distinct names of all columns that have a role."""
        return list(
            dict.fromkeys([*self.key, self.entity, self.text, self.rating, self.time])
        )

    def version_columns(self, columns: list[str]) -> list[str]:
        """Return the non-key columns in the sort precedence used to select the latest version of a key."""
        priority_columns = [
            name for name in (self.time, self.text, self.rating) if name in columns
        ]
        return [
            name
            for name in dict.fromkeys(priority_columns + list(columns))
            if name not in self.key
        ]


@dataclass(frozen=True)
class ModerationPolicy:
    """Rejection threshold and masking rules for reviews that contain blocked words.

    A review is rejected when its ratio of blocked words is at least ``limit``, measured in
    ``"characters"`` or ``"words"``. In accepted reviews, each match is replaced by ``mask``, or by one
    asterisk per character if ``mask`` is None.
    """

    limit: float = 0.2
    share_of: str = "characters"
    mask: str | None = None

    def __post_init__(self) -> None:
        if not self.limit > 0:
            raise ValueError(f"the rejection limit must be above 0, not {self.limit}")
        if self.share_of not in ("characters", "words"):
            raise ValueError(
                f"share_of must be 'characters' or 'words', not {self.share_of!r}"
            )


REVIEW_ROLES = ColumnRoles()
RAW_REVIEW_ROLES = ColumnRoles(
    key=("restaurantId", "reviewId"), entity="restaurantId", time="publishedAt"
)

CHARACTER_RATIO_POLICY = ModerationPolicy()
WORD_RATIO_POLICY = ModerationPolicy(share_of="words", mask="****")
