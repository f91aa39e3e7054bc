"""How rows get to the models: in partitions of bounded size, and from contacts that are at hand."""
from tablelens.plans import contact_rows


def test_split_of_contacts_at_hand(spark, small_dir):
    current = contact_rows.current_contacts(contact_rows.contacts(spark, small_dir)).where("contact_id % 5 = 0")
    split = contact_rows.published_split(spark, "some_contacts", current)
    assert split.count() == current.where("y is not null").count() > 0
