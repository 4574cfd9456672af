"""The order-dependent steps done the plain way, one row at a time, to compare the joins with."""

from collections import defaultdict
from datetime import datetime, timezone
from itertools import count
from operator import itemgetter


def lower(text):
    return None if text is None else text.lower()


def sort_by_column(rows, column="rule_no"):
    return sorted(rows, key=itemgetter(column))


def levenshtein(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
        above = row
    return above[-1]


def max_edit_distance(text):
    length = len(text.replace("foundation", "").replace("fund", ""))
    return 0 if length <= 4 else 1 if length <= 10 else 2


def filter_valid_donors(tables):
    blocked = {lower(row["email"]) for row in tables["do_not_import"]} | {None}
    return [
        person
        for person in sort_by_column(tables["staged_people"], "id")
        if lower(person["email"]) not in blocked
        and not any(
            "test" in (lower(person[c]) or "")
            for c in ("first_name", "last_name", "email")
        )
    ]


class PersonResolver:
    """Person resolution. ``links`` maps a donor to (person id, stage, whether they registered)."""

    def __init__(self, tables, exact=False):
        self.tables = tables
        self.fold = (lambda email: email) if exact else lower
        self.donors = {donor["id"]: donor for donor in filter_valid_donors(tables)}
        self.holder = {
            lower(d["email"]): d["id"] for d in reversed(self.donors.values())
        }
        self.registry = {row["id"]: dict(row) for row in tables["registry"]}
        self.primary = {row["id"]: row["email"] for row in tables["registry"]}
        self.addresses = [
            (row["email"], row["person_id"]) for row in tables["addresses"]
        ]
        by_owner = sorted(self.addresses, key=itemgetter(1), reverse=True)
        self.owner = {lower(email): person for email, person in by_owner}
        self.new_ids = count(
            max([0, *self.registry, *(p for _, p in self.addresses)]) + 1
        )
        self.links, self.applied_remaps = {}, {}

    def file(self, email, person):
        if lower(email) not in self.owner:
            self.owner[lower(email)] = person
            self.addresses.append((email, person))

    def link(self, donor, stage, emails):
        owners = [
            self.owner[lower(email)] for email in emails if lower(email) in self.owner
        ]
        person = min(owners) if owners else next(self.new_ids)
        if not owners:
            self.registry[person] = {
                **self.donors[donor],
                "birth_date": None,
                "source": "import",
            }
            self.primary[person] = emails[0]
        for email in emails:
            self.file(email, person)
        self.links[donor] = (person, stage, not owners)
        return person

    def remap(self):
        holder = {
            self.fold(d["email"]): d["id"] for d in reversed(self.donors.values())
        }
        for rule in sort_by_column(self.tables["remap_emails"]):
            emails = [rule["preferred_email"], rule["old_email"]]
            picks = [
                holder[email] for email in map(self.fold, emails) if email in holder
            ]
            if None not in emails and picks and min(picks) not in self.links:
                self.primary[self.link(min(picks), "remap", emails)] = emails[0]
                self.applied_remaps[rule["rule_no"]] = min(picks)
        return self

    def migrate(self):
        self.remap()
        listed = {row["id"] for row in self.tables["registry"]}
        for rule in sort_by_column(self.tables["merge_candidates"]):
            pick = self.holder.get(lower(rule["email"]))
            if pick is not None and not rule["skip"] and rule["person_id"] in listed:
                self.file(rule["email"], rule["person_id"])
                self.links.setdefault(pick, (rule["person_id"], "merge", False))
        dates = {}
        for donor, row in self.donors.items():
            if donor not in self.links:
                self.link(donor, "email", [row["email"]])
            person = self.links[donor][0]
            dates[person] = dates.get(person) or row["birth_date"]
        for person in dates.keys() & self.registry.keys():
            self.registry[person]["birth_date"] = dates[person]
        return self

    def continued(self, tables):
        """The same resolution for other donors, starting from what this one has left."""
        registry = [
            {**row, "id": i, "email": self.primary[i]}
            for i, row in self.registry.items()
        ]
        addresses = [
            {"email": email, "person_id": person} for email, person in self.addresses
        ]
        later = PersonResolver({**tables, "registry": registry, "addresses": addresses})
        later.links, later.primary = dict(self.links), dict(self.primary)
        return later

    def email_of(self, person):
        return lower(self.primary.get(person))

    def registry_rows(self):
        details = itemgetter("first_name", "last_name", "birth_date", "source")
        return [(i, self.primary[i], *details(row)) for i, row in self.registry.items()]


class OrganizationResolver:
    """Organization resolution. ``answers`` maps a rule_no to (rule, organization id, found_by)."""

    def __init__(self, tables):
        self.tables = tables
        self.names = {}
        self.keywords = {}
        self.oldest = {}
        self.answers = {}
        self.mapped, self.distances = {}, {}
        self.live = {row["id"]: row for row in tables["org_catalog"]}
        self.new_ids = count(max([0, *self.live]) + 1)
        for row in sorted(
            self.live.values(),
            key=lambda r: (not r["created_at"], r["created_at"], r["id"]),
        ):
            self.add(row["name"], row["id"], row["keywords"])

    def add(self, name, org=None, keywords=None):
        org = next(self.new_ids) if org is None else org
        self.names[org] = name
        self.keywords[org] = {
            keyword for keyword in keywords or [] if keyword is not None
        }
        self.oldest.setdefault(name.lower(), org)
        return org

    def continued(self, tables):
        """The same resolution for other donations, starting from what this one has left."""
        now = {"created_at": datetime.now(timezone.utc)}
        catalog = [
            self.live.get(org, now)
            | {"id": org, "name": name, "keywords": self.keywords[org]}
            for org, name in self.names.items()
        ]
        later = OrganizationResolver({**tables, "org_catalog": catalog})
        later.mapped = dict(self.mapped)
        return later

    def merge_keywords(self):
        for rule in sort_by_column(self.tables["org_rules"]):
            name = (
                rule["donation_target"]
                if rule["remap_to"] is None
                else rule["remap_to"]
            )
            if name and rule["keywords"] is not None:
                if name.lower() not in self.oldest:
                    self.add(name)
                pieces = rule["keywords"].split(",") if rule["keywords"] else []
                self.keywords[self.oldest[name.lower()]].update(pieces)
        return self

    def remap(self):
        holders = defaultdict(set)
        for org, keywords in self.keywords.items():
            for keyword in keywords:
                holders[keyword.lower()].add(org)
        for rule in sort_by_column(self.tables["org_rules"]):
            wanted = lower(rule["remap_to"])
            target = rule["donation_target"]
            if not wanted:
                continue
            if wanted not in self.oldest and not holders[wanted]:
                self.answers[rule["rule_no"]] = (
                    rule,
                    self.add(rule["remap_to"]),
                    "created",
                )
                continue
            by_name = wanted in self.oldest
            org = self.oldest[wanted] if by_name else min(holders[wanted])
            self.answers[rule["rule_no"]] = (
                rule,
                org,
                "name" if by_name else "keyword",
            )
            self.keywords[org] = {wanted, *map(lower, self.keywords[org])}
            if target is not None and len(target) < 20:
                self.keywords[org].add(target)
                holders[target.lower()].add(org)
        return self

    def nearest(self, target, aliases):
        budget = max_edit_distance(target)
        letters = set(target)
        found = [
            (levenshtein(target, alias), org)
            for length in range(len(target) - budget, len(target) + budget + 1)
            for alias, alias_letters, org in aliases[length]
            if len(letters ^ alias_letters) <= 2 * budget
        ]
        return min((match for match in found if match[0] <= budget), default=None)

    def resolve(self, exact=False):
        """Set ``mapped``, ``curated``, ``distances`` and ``stored``, each by lowercased target."""
        self.merge_keywords().remap()
        donors = {person["id"] for person in filter_valid_donors(self.tables)}
        spellings, in_use = defaultdict(set), set()
        for donation in self.tables["staged_donations"]:
            if donation["target"]:
                spellings[donation["target"].lower()].add(donation["target"])
                if donation["contact_id"] in donors:
                    in_use.add(donation["target"])
        self.stored = {target: min(spelled) for target, spelled in spellings.items()}
        counted = set(self.stored.values())
        in_use = {target.lower() for target in in_use if not exact or target in counted}
        aliases = defaultdict(list)
        for org, name in self.names.items():
            for alias in map(lower, {name, *self.keywords[org]}):
                aliases[len(alias)].append((alias, set(alias), org))
        named = {name: org for org, name in sorted(self.names.items(), reverse=True)}
        self.curated = {
            lower(rule["donation_target"]): (number, org)
            for number, (rule, org, _) in self.answers.items()
            if not exact or rule["donation_target"] in counted
        }
        for target in sorted(spellings.keys() - self.mapped.keys()):
            if target in in_use and (match := self.nearest(target, aliases)):
                self.distances[target], self.mapped[target] = match[0], (
                    match[1],
                    "fuzzy",
                )
            elif target in self.curated:
                self.mapped[target] = (self.curated[target][1], "rule")
            else:
                name = min(spellings[target])
                self.mapped[target] = (
                    named[name] if name in named else self.add(name),
                    "own_name",
                )
        return self


def build_donation_facts(tables, people=None, organizations=None):
    """Each donation that loads, with its person, organization and day."""
    people = (people or PersonResolver(tables)).migrate()
    organizations = (organizations or OrganizationResolver(tables)).resolve()
    listed = {
        row["code"] for row in tables["code_lists"] if row["list_name"] == "currency"
    }
    hashes, loaded = set(), []
    for donation in sort_by_column(tables["staged_donations"], "id"):
        repeated = donation["md5_hash"] is not None and donation["md5_hash"] in hashes
        hashes.add(donation["md5_hash"])
        sound = (
            not repeated
            and donation["target"]
            and donation["currency"] in listed | {None}
        )
        if sound and donation["contact_id"] in people.donors:
            person = people.links[donation["contact_id"]][0]
            org = organizations.mapped[donation["target"].lower()][0]
            instant = donation["created_at"]
            loaded.append(
                {
                    **donation,
                    "person_id": person,
                    "organization_id": org,
                    "person_email": people.email_of(person),
                    "org_name": organizations.names[org],
                    "currency_code": donation["currency"],
                    "donation_date": instant
                    and instant.astimezone(timezone.utc).date(),
                }
            )
    return loaded
