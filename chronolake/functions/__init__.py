"""Column-level building blocks: fingerprints, interval predicates and orderings."""
