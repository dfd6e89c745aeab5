"""Column expressions for money, text, dates and business labels. All run inside the JVM."""
