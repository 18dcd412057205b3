"""Guest addresses against handing them out one by one. All names are made up."""

import random

from innsight.operators.changes import unique_emails


def one_by_one(guests):
    names = {i: f"{first}.{last}".replace(" ", ".").lower() for i, first, last in guests}
    used, seen, out = set(names.values()), set(), {}
    for i in sorted(names):
        address, number = names[i], 0
        while names[i] in seen and (number == 0 or address in used):
            number += 1
            address = f"{names[i]}{number}"
        seen.add(names[i])
        used.add(address)
        out[i] = f"{address}@guests.example"
    return out


def test_addresses_equal_handing_them_out_one_by_one(spark):
    draw = random.Random(4)
    many = [("Ann", "Lee")] * 45 + [("Ann", "Lee1")] * 6 + [("Ann", "Lee11")] * 3 + [("Ann", "Lee 1")] * 3 + [("Ann", "Lee0")] * 3 + [("Bo", "O'Neil")] * 2 + [("Émil", "Ng2")]
    draw.shuffle(many)
    for people in ([("Ann", "Lee")] * 13 + [("Ann", "Lee1")] * 2, [("Ann", "Lee1")] * 2 + [("Ann", "Lee")] * 13, many):
        guests = [(3 * i + 1, *name) for i, name in enumerate(people)]
        rows = unique_emails(spark.createDataFrame(guests, "guest_id long, first_name string, last_name string")).collect()
        assert len({r.email for r in rows}) == len(guests)
        assert {r.guest_id: r.email for r in rows} == one_by_one(guests)
