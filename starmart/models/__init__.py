"""The sixteen models that turn landing tables into a star schema."""
