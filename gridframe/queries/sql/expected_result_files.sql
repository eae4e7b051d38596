-- The files of a result folder and their variables.
SELECT * FROM (VALUES
    ('activepower_thermalstandard.csv', 'thermal'),
    ('df_ren_dis.csv', 'renewable'),
    ('charge_energyreservoirstorage.csv', 'charge'),
    ('discharge_energyreservoirstorage.csv', 'discharge'),
    ('curtailment.csv', 'curtailment'),
    ('flows.csv', 'flow'),
    ('demand.csv', 'demand')
) files(file_name, variable)
