"""Tables that change over time: snapshots, revisions and the monthly refresh."""
