"""Reports built from the order history, the weblogs and the leads."""
