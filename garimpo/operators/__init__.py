"""DataFrame transformations that turn raw registry rows into leads, segments, searches and reports."""
