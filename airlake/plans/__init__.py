"""Jobs built from the operators: lake and star loads, validation runs,
report queries and the AQI forecast."""
