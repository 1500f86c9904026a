"""Column expressions: UTC time, speeds, country codes and the text record format."""
