SELECT *
FROM (
    VALUES ('AUSTRALIA', 'Australia'), ('CANADA', 'Canada'), ('DE', 'Germany'), ('FRANCE', 'France'),
        ('GERMANY', 'Germany'), ('UNITED KINGDOM', 'United Kingdom'), ('UNITED STATES', 'United States'),
        ('US', 'United States'), ('USA', 'United States')
) AS known(spelling, country)
