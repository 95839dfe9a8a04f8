"""Link classification rules.

A link is fully described by its *facts*: which attribute kinds the two entities share, which velocity flags they
have, and which status classes the linked entity belongs to. These are packed into a bitmask in the long column
`facts`, which keeps rows narrow in the largest shuffles. Each flag is a SQL predicate on that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import typed_literal
from riskloom.operators.links.spec import LinkSpec

ADDRESSES = ("address_business", "address_home", "address_mail")
NAMES = ("name_dba", "name_legal")
PHONES = ("phone_business", "phone_home")
IDENTITY = ("taxid_business", "taxid_person", *NAMES, "owner")
INFRASTRUCTURE = (*PHONES, "ip", "device", "bank_account")
STRONG = (*IDENTITY, "bank_account", "email_business", "url")

WEAK_LINK_STATUS_CLASSES = ("fraud", "fraud_manual_decline", "decline", "credit")
VELOCITY_STATUS_CLASSES = ("bad", "fraud", "decline", "suspicious_1", "suspicious_4")


class LinkRules:
    """Fact bitmasks and flag predicates for a `LinkSpec`."""

    def __init__(self, spec: LinkSpec) -> None:
        fact_names = [*spec.kinds, *spec.velocities, *spec.status_classes]
        if len(set(fact_names)) < len(fact_names) or len(fact_names) > 63:
            raise ValueError(
                "Kinds, velocity flags and status classes need distinct names, and at most 63 in all."
            )
        self.spec = spec
        self.bits = {name: 1 << bit_index for bit_index, name in enumerate(fact_names)}

    def kind_fact(self, kind_col: str) -> Column:
        """Return the bit for the shared attribute kind in `kind_col`."""
        return typed_literal(
            {name: self.bits[name] for name in self.spec.kinds}, "map<string, bigint>"
        )[F.col(kind_col)]

    def velocity_facts(self, days_apart: Column) -> Column:
        """Return the velocity bitmask for a match whose two edges started `days_apart` days apart."""
        windows = self.spec.velocities.items()
        return sum(
            (
                F.when(days_apart <= days, self.bits[name]).otherwise(0)
                for name, days in windows
            ),
            F.lit(0),
        )

    def status_facts(self, status_col: str) -> Column:
        """Return the status class bitmask for `status_col`, or 0 for a null or unclassified status."""
        masks_by_status = {
            code: sum(
                self.bits[name]
                for name, codes in self.spec.status_classes.items()
                if code in codes
            )
            for code in self.spec.classed_statuses
        }
        return F.coalesce(
            typed_literal(masks_by_status, "map<string, bigint>")[F.col(status_col)],
            F.lit(0),
        )

    def has(self, *fact_names: str) -> str:
        """Return a SQL predicate that is true if any of the given facts is set."""
        return f"((facts & {sum(self.bits[name] for name in fact_names)}L) != 0)"

    def is_link(self) -> str:
        """Return a SQL predicate that is true if a pair shares a primary kind and so qualifies as a link."""
        return self.has(*self.spec.primary_kinds)

    def status_flags(self) -> dict[str, str]:
        """Return predicates for the linked entity's status classes, alone and combined with link strength."""
        has = self.has

        def has_only(*kinds: str) -> str:
            return f"{has(*kinds)} AND NOT {has(*[kind for kind in self.spec.kinds if kind not in kinds])}"

        is_weak = f"({has_only('ip')} OR {has_only(*ADDRESSES)})"
        return {
            "ip_only": has_only("ip"),
            "address_only": has_only(*ADDRESSES),
            **{name: has(name) for name in self.spec.status_classes},
            **{
                f"{name}_weak": f"{has(name)} AND {is_weak}"
                for name in WEAK_LINK_STATUS_CLASSES
            },
            "credit_strong": f"{has('credit')} AND {has(*STRONG)}",
        }

    def relationship_flags(self) -> dict[str, str]:
        """Return predicates for relationship types. Shared infrastructure without a shared identity is suspicious."""
        has = self.has
        same_infrastructure = f"NOT {has(*IDENTITY)} AND {has(*INFRASTRUCTURE)}"
        same_account = f"NOT {has(*IDENTITY)} AND {has('bank_account')}"
        same_home = f"{has('address_home')} AND {has(*PHONES, 'ip')}"
        both_names = f"{has('name_dba')} AND {has('name_legal')}"
        relationships = {
            "individual": has("bank_account", "taxid_person", "owner"),
            "household": f"NOT {has('owner_lastname')} AND ({has('bank_account')} OR {same_home})",
            "business": f"({has('taxid_business', 'address_business', 'url')} OR {both_names})",
        }
        flags = {
            "suspicious_1": same_infrastructure,
            "suspicious_2": f"{same_account} AND {has('bad')}",
            "suspicious_3": same_account,
            "suspicious_4": f"{same_infrastructure} AND {has('bad')}",
        }
        for name, predicate in relationships.items():
            flags |= {name: predicate, f"{name}_bad": f"{predicate} AND {has('bad')}"}
        for name in VELOCITY_STATUS_CLASSES:
            predicate = flags.get(name) or has(name)
            flags |= {
                f"{velocity}_{name}": f"{has(velocity)} AND {predicate}"
                for velocity in self.spec.velocities
            }
        return flags

    def counted_flags(self) -> dict[str, str]:
        """Return the predicate for each link feature, keyed by count column name and in table column order."""
        flags = {
            "link": "true",
            **{name: self.has(name) for name in self.spec.velocities},
            **self.status_flags(),
            **self.relationship_flags(),
            **{kind: self.has(kind) for kind in self.spec.kinds},
            "name": self.has(*NAMES),
        }
        return {f"{name}_ct": predicate for name, predicate in flags.items()}
