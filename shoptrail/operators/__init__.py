"""DataFrame-to-DataFrame building blocks: cleaning, session facts and skew-safe primitives."""
