"""DataFrame-to-DataFrame transformations. Any data they write is temporary and scoped to the application."""
