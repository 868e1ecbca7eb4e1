"""DataFrame operators: cleaning, marts, profiles and lineage audits."""
