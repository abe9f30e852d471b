"""DataFrame -> DataFrame operators: reading clean-up, the star schema,
quality rules, audits and station views."""
