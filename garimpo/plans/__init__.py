"""DataFrame utilities for scalable query plans: skew handling, total ordering and materialized intermediates."""
