"""Generic, skew-resistant DataFrame operators that do not depend on the sales schema."""
