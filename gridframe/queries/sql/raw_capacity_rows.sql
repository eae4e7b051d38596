-- The capacity file of the raw cases.
SELECT * EXCLUDE (revision) FROM capacity_revision_merge
