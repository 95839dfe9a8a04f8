"""Configuration for linking entities and classifying them by status."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TRUSTED_FEEDS = (
    "application",
    "profile",
    "address",
    "bank",
    "comms",
    "contact",
    "device",
    "audit",
    "bureau",
)

# Attribute kinds that can link two entities, mapped to their (type, subtype) in the source feeds.
KINDS = {
    "address_business": ("address", "business"),
    "address_home": ("address", "home"),
    "address_mail": ("address", "mail"),
    "bank_account": ("bank", "account"),
    "name_dba": ("name", "dba"),
    "name_legal": ("name", "legal"),
    "device": ("device", "device"),
    "email_business": ("email", "business"),
    "taxid_business": ("taxid", "business"),
    "taxid_person": ("taxid", "person"),
    "ip": ("ip", "ip"),
    "phone_business": ("phone", "business"),
    "phone_home": ("phone", "home"),
    "owner": ("owner", "owner"),
    "owner_lastname": ("owner_lastname", "owner"),
    "url": ("url", "url"),
}

# Status codes by class. Classes overlap, and each fraud status is also its own class.
FRAUD_STATUSES = (
    "fraud_application",
    "fraud_first_party",
    "fraud_third_party",
    "fraud_manual_decline",
)
STATUS_CLASSES = {
    "bad": (
        *FRAUD_STATUSES,
        "credit_decline",
        "credit_closure",
        "policy_decline",
        "policy_closure",
    ),
    "fraud": FRAUD_STATUSES,
    "decline": ("fraud_manual_decline", "credit_decline", "policy_decline"),
    "credit": ("credit_decline", "credit_closure"),
    **{status: (status,) for status in FRAUD_STATUSES},
}


@dataclass(frozen=True)
class LinkSpec:
    """Feed code mappings and thresholds for entity linking.

    The flag rules refer to the keys of `kinds` and `status_classes`. To use other feeds, keep the keys and change
    the codes they map to.
    """

    entity_type: str = "merchant"
    feeds: tuple[str, ...] = TRUSTED_FEEDS
    kinds: Mapping[str, tuple[str, str]] = field(default_factory=KINDS.copy)
    status_classes: Mapping[str, tuple[str, ...]] = field(
        default_factory=STATUS_CLASSES.copy
    )
    # Attribute kinds that add detail to a link but are too common to establish one.
    secondary_kinds: tuple[str, ...] = ("owner_lastname",)
    # Types whose blocklist entries apply to one subtype. Other entries block the value under every subtype.
    blocked_by_subtype: tuple[str, ...] = ("bank", "taxid")
    # A value shared by this many entities is a hub (e.g. a payment gateway's address) and is excluded from linking.
    hub_degree: int = 1000
    # Two entities that started using a shared value within this many days of each other get a velocity flag.
    velocity_days: tuple[int, ...] = (15, 60)

    @property
    def velocities(self) -> dict[str, int]:
        """Velocity flag names mapped to their window lengths in days."""
        return {f"velocity_{days}": days for days in self.velocity_days}

    @property
    def primary_kinds(self) -> list[str]:
        """Attribute kinds that are sufficient to establish a link."""
        return [kind for kind in self.kinds if kind not in self.secondary_kinds]

    @property
    def classed_statuses(self) -> list[str]:
        """Sorted status codes that belong to at least one class."""
        return sorted(
            {code for codes in self.status_classes.values() for code in codes}
        )


DEFAULT_SPEC = LinkSpec()
