"""Landing-table schemas and readers, the table store with its write policies, file loads."""
