"""Reports on traffic, audiences, pages, products and the sign-up funnel."""
